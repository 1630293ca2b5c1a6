"""PII detection rules: regex patterns for identifiers and a lexicon of names and titles."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple


class Identifier(NamedTuple):
    """An identifier type, with Java regexes for its ``value`` and a preserved ``lead_in`` prefix."""

    kind: str
    lead_in: str
    value: str


_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_NUMBER_END = r"(?![\p{L}\p{N}])"
_SECRET_LABEL = r"""(?i:(?:api|access)[_-]?key|secret|token|passw(?:or)?d)["']?\s{0,3}[:=]\s{0,3}["']?"""
_HAS_DIGIT = r"(?=[\w+/=-]{0,64}\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
# The first hextet of a global, private or link-local IPv6 address, then the rest in full or "::" compressed form.
_IPV6_NETWORK = r"(?:[23]\p{XDigit}{3}|(?i:fd\d\p{XDigit}|fd\p{XDigit}\d|fe80)):"
_IPV6_REST = (
    rf"(?:(?:{_HEXTET}:){{6}}{_HEXTET}|(?:{_HEXTET}:){{0,5}}(?::{_HEXTET}){{1,6}})"
)
# Country codes keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "CZ ES PK RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR EG UA",
    31: "MT",
}
_IBAN = "|".join(
    rf"(?:{'|'.join(countries.split())})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)

# Every match of these patterns contains a digit or an at sign.
IDENTIFIERS = (
    Identifier(
        "email",
        "",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+",
    ),
    Identifier(
        "secret", _SECRET_LABEL, _HAS_DIGIT + r"[\w+/=-]{8,}+(?:\.[\w+/=-]{8,}+){0,2}"
    ),
    Identifier(
        "secret",
        r"(?:AKIA|gh[pousr]_|sk-|xox[abp]-|Bearer )",
        _HAS_DIGIT + r"[\w+/=-]{16,}+",
    ),
    Identifier("iban", "", rf"(?=[A-Z]{{2}}\d)(?:{_IBAN})" + _NUMBER_END),
    Identifier("ipv6", _IPV6_NETWORK, _IPV6_REST + _NUMBER_END),
    Identifier(
        "card",
        "",
        r"(?<!\d[.,])\d{4}(?:\d{11,12}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})"
        + _NUMBER_END,
    ),
    Identifier("national_id", "", r"\d{3}-\d\d-\d{4}" + _NUMBER_END),
    Identifier("ip", "", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"),
    Identifier(
        "phone",
        r"(?:\+?1[ .-]?)?",
        r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}" + _NUMBER_END,
    ),
    Identifier(
        "phone",
        r"\+(?:\d{1,3}(?=[ .(-])|\d)",
        r"(?:[ .()-]{0,2}\d){7,13}" + _NUMBER_END,
    ),
)
# For these identifier types, values that differ only in digit grouping are the same entity.
NUMBER_KINDS = ("card", "national_id", "phone")

WORD_START = r"(?<![\p{L}\p{N}])"
NAME_WORD = r"(?:[OD]['’])?\p{Lu}\p{L}++(?:-\p{Lu}\p{L}++)?"

# Replacement letters for each script. Other scripts fall back to Latin.
ALPHABETS = {
    "Cyrillic": "абвгдежзиклмнопрстуфхцчшэюя",
    "Greek": "αβγδεζηθικλμνξοπρστυφχψω",
    "Arabic": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
    "Han": "安白晨东芳光海华建静兰林明宁平青山天文新雪阳英玉云",
    "Latin": "abcdefghijklmnopqrstuvwxyz",
}

# Common given names that are not also ordinary words, by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Amelia Anna Barbara Brigitte Camille Carmen Charlotte Claudia Elena Elizabeth"
    " Emily Emma Fatima Hannah Helga Isabel Jane Jennifer Jessica Julia Laura Linda Lisa Lucia Margaret Maria"
    " Marie Mary Monika Olivia Patricia Priya Sarah Sophie Susan",
    (
        "Latin",
        "male",
    ): "Ahmed Andrew Carlos Charles Christopher Daniel David Diego Edward Felix François George"
    " Hans Henry Jacques James Javier John José Joseph Juan Klaus Lukas Matthew Michael Miguel Oliver Pablo"
    " Paul Peter Pierre Richard Robert Thomas William Wolfgang",
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Павел Пётр Сергей",
    ("Greek", "female"): "Αικατερίνη Άννα Δήμητρα Ελένη Ιωάννα Μαρία",
    ("Greek", "male"): "Γεώργιος Γιώργος Δημήτρης Ιωάννης Κώστας Νίκος",
}
_LATIN_SURNAMES = (
    "Alvarez Andersen Barnes Becker Bennett Bianchi Carter Costa Dubois Fischer Fontaine Foster Garcia Hoffmann"
    " Hughes Jansen Keller Lambert Larsen Mercier Moreno Murphy Navarro Novak Ortega Palmer Richter Romano"
    " Sullivan Turner Wagner Walsh"
)
SURNAMES = {
    ("Latin", "female"): _LATIN_SURNAMES,
    ("Latin", "male"): _LATIN_SURNAMES,
    (
        "Cyrillic",
        "female",
    ): "Белова Волкова Зайцева Козлова Лебедева Морозова Новикова Орлова Попова Соколова",
    (
        "Cyrillic",
        "male",
    ): "Белов Волков Зайцев Козлов Лебедев Морозов Новиков Орлов Попов Соколов",
    ("Greek", "female"): "Βλάχου Καραγιάννη Μακρή Νικολαΐδη Παπαδάκη Παππά",
    ("Greek", "male"): "Βλάχος Καραγιάννης Μακρής Νικολαΐδης Παπαδάκης Παππάς",
}
# Honorifics keyed by the gender they imply.
TITLES = {
    "female": "Mrs. Mrs Ms. Ms Miss Frau Madame Mme Señora Sra. г-жа",
    "male": "Mr. Mr Herr Monsieur Señor Sr. г-н",
    None: "Dr. Dr Prof.",
}


@dataclass(frozen=True)
class Lexicon:
    """Space-separated replacement names by script and gender. Given names are also used for detection."""

    given_names: Mapping[tuple[str, str], str] = field(default_factory=GIVEN_NAMES.copy)
    surnames: Mapping[tuple[str, str], str] = field(default_factory=SURNAMES.copy)
    titles: Mapping[str | None, str] = field(default_factory=TITLES.copy)

    def given(self, gender: str) -> list[str]:
        """Return the given names for a gender across all scripts."""
        return " ".join(
            names
            for (_, name_gender), names in self.given_names.items()
            if name_gender == gender
        ).split()

    def all_titles(self) -> list[str]:
        """Return the titles for all genders."""
        return " ".join(self.titles.values()).split()

    def name_or_title(self) -> str:
        """Return a regex that finds a given name or title, consuming only its first character.

        Java rejects non-matching positions fastest when the regex starts by consuming a simple character class.
        """
        return f"{self._initials()}(?<=(?={_build_alternation(self.all_titles() + self._all_given())}).)"

    def person_pattern(self) -> str:
        """Return a regex for a title plus up to three capitalised words, or a given name plus up to two."""
        with_title = rf"{_build_alternation(self.all_titles())}(?: {NAME_WORD}){{1,3}}"
        with_given_name = rf"(?={_build_alternation(self._all_given())}(?!\p{{L}})){NAME_WORD}(?: {NAME_WORD}){{0,2}}"
        return f"(?={self._initials()})(?:{with_title}|{with_given_name})"

    def _all_given(self) -> list[str]:
        return self.given("female") + self.given("male")

    def _initials(self) -> str:
        return (
            r"[\p{Lu}"
            + "".join(
                sorted({word[0] for word in self.all_titles() if not word[0].isupper()})
            )
            + "]"
        )


def _build_alternation(words: list[str]) -> str:
    """Build a regex alternation grouped by first character, so only words with a matching initial are tried."""
    branches = [
        rf"\Q{initial}\E(?:" + "|".join(rf"\Q{word[1:]}\E" for word in group) + ")"
        for initial, group in groupby(sorted(words), key=lambda word: word[0])
    ]
    return f"(?:{'|'.join(branches) or '(?!)'})"
