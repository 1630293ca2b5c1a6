-- The listed series and the zones of the split region.
-- uses: zones(named_series)
SELECT reg_code, energy_type, sj_code, zone, reg_name, value FROM zones
