"""Detection, validation and format-preserving pseudonymization of personal data (PII)."""

import re
from collections.abc import Iterable, Iterator
from datetime import date
from string import ascii_lowercase, digits

from tapetalk.llm.kernels.feistel import FormatPreservingShifter

MONTHS = "January February March April May June July August September October November December".split()
DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
ACCENTED_LETTERS = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers for a US Social Security number.
SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)

MONTH_PATTERN = "|".join(MONTHS)
DATE_LAYOUTS = (
    r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)",
    r"(?P<year>\d{4})/(?P<month>\d\d)/(?P<day>\d\d)",
    r"(?P<day>\d\d)\.(?P<month>\d\d)\.(?P<year>\d{4})",
    r"(?P<month>\d\d)/(?P<day>\d\d)/(?P<year>\d{4})",
    rf"(?P<day>[1-9]\d?) (?P<month>{MONTH_PATTERN}) (?P<year>\d{{4}})",
    rf"(?P<month>{MONTH_PATTERN}) (?P<day>[1-9]\d?), (?P<year>\d{{4}})",
)
NUMBER_FORMATS = {
    "iban": r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){1,2}(?: \d{4}){1,6}(?: \d{1,3})?)",
    "card": r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+[1-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d",
    "ipv4": r"\d{1,3}(?:\.\d{1,3}){3}",
    "date": "|".join(re.sub(r"\?P<\w+>", "?:", layout) for layout in DATE_LAYOUTS),
}
NUMBER_PATTERN = "|".join(
    f"(?P<{kind}>{pattern})" for kind, pattern in NUMBER_FORMATS.items()
)
PII_CANDIDATE_PATTERN = re.compile(
    r"(?P<email>(?<![\w.%+-])[\w.%+-]{1,64}+@[\w-]+(?:\.[\w-]+)+)"
    rf"|(?a:(?<![A-Za-z\d])(?<!\d\.)(?:{NUMBER_PATTERN})(?:(?=T\d\d:)|(?![A-Za-z\d]|\.\d)))"
)
# Prefilter: every candidate has a digit or "@" within HINT_REACH characters of its start.
HINTS = re.compile(r"[0-9@](?:[^0-9@]{0,320}+[0-9@])*+")
HINT_REACH = 64
MAX_TAIL = 256


def iter_pii_replacements(
    text: str, shift: FormatPreservingShifter
) -> Iterator[tuple[str, int, int, str]]:
    """Yield ``(kind, start, end, replacement)`` for each valid PII value in ``text``, in order."""
    for hint in HINTS.finditer(text):
        for match in PII_CANDIDATE_PATTERN.finditer(
            text, max(hint.start() - HINT_REACH, 0), hint.end() + MAX_TAIL
        ):
            if replacement := SHIFT_FUNCTIONS[match.lastgroup](match[0], shift):
                yield match.lastgroup, match.start(), match.end(), replacement


def luhn_check_digit(payload: str) -> str:
    """Compute the Luhn check digit for a card number payload."""
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two mod-97 check digits of an IBAN."""
    return f"{98 - int(''.join(str(int(char, 36)) for char in account.replace(' ', '') + country + '00')) % 97:02}"


def _shift_card_number(value: str, shift: FormatPreservingShifter) -> str | None:
    number = _extract_digits(value)
    if luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = _shift_digits("card", number[:-1], shift)
    return _replace_digits(value, payload + luhn_check_digit(payload))


def _shift_iban(value: str, shift: FormatPreservingShifter) -> str | None:
    country, account = value[:2], value[4:]
    if iban_check_digits(country, account) != value[2:4]:
        return None
    account = _replace_digits(
        account, _shift_digits(f"iban {country}", _extract_digits(account), shift)
    )
    return country + iban_check_digits(country, account) + account


def _shift_ssn(value: str, shift: FormatPreservingShifter) -> str | None:
    parts = [int(part) for part in value.split("-")]
    is_valid = all(
        part in allowed for part, allowed in zip(parts, SSN_PARTS, strict=True)
    )
    return (
        "{:03}-{:02}-{:04}".format(*shift("ssn", parts, SSN_PARTS))
        if is_valid
        else None
    )


def _shift_phone(value: str, shift: FormatPreservingShifter) -> str:
    """Pseudonymize a phone number, preserving any leading digits that could be a country code."""
    number = _extract_digits(value)
    prefix_len = 1 if value.startswith(("+1", "+7")) else 3 * value.startswith("+")
    return _replace_digits(
        value, number[:prefix_len] + _shift_digits("phone", number[prefix_len:], shift)
    )


def _shift_ipv4(value: str, shift: FormatPreservingShifter) -> str | None:
    octets, alphabets = zip(
        *((int(part), OCTETS_BY_WIDTH[len(part)]) for part in value.split(".")),
        strict=True,
    )
    is_valid = all(
        octet in allowed for octet, allowed in zip(octets, alphabets, strict=True)
    )
    return ".".join(map(str, shift("ipv4", octets, alphabets))) if is_valid else None


def _shift_date(value: str, shift: FormatPreservingShifter) -> str | None:
    match = next(filter(None, (re.fullmatch(layout, value) for layout in DATE_LAYOUTS)))
    has_month_name = match["month"] in MONTHS
    month = MONTHS.index(match["month"]) + 1 if has_month_name else int(match["month"])
    try:
        ordinal = date(int(match["year"]), month, int(match["day"])).toordinal()
    except ValueError:
        return None
    if ordinal not in DAYS:
        return None
    shifted = date.fromordinal(*shift("date", [ordinal], [DAYS]))
    fields = {
        "year": shifted.year,
        "month": f"{shifted.month:02}",
        "day": f"{shifted.day:02}",
    }
    fields |= (
        {"month": MONTHS[shifted.month - 1], "day": shifted.day}
        if has_month_name
        else {}
    )
    for name in sorted(fields, key=match.start, reverse=True):
        value = f"{value[: match.start(name)]}{fields[name]}{value[match.end(name) :]}"
    return value


def _shift_email(value: str, shift: FormatPreservingShifter) -> str:
    """Pseudonymize the Latin letters and digits in the local part, preserving character class and case."""
    local_part, _, domain = value.partition("@")
    char_classes = (
        ascii_lowercase,
        digits,
        ACCENTED_LETTERS,
        ascii_lowercase.upper(),
        ACCENTED_LETTERS.upper(),
    )
    alphabets = [
        next((alphabet for alphabet in char_classes if char in alphabet), char)
        for char in local_part
    ]
    return (
        f"{''.join(shift(f'email {domain.lower()}', local_part, alphabets))}@{domain}"
    )


def _extract_digits(value: str) -> str:
    return "".join(filter(digits.__contains__, value))


def _shift_digits(tweak: str, number: str, shift: FormatPreservingShifter) -> str:
    return "".join(shift(tweak, number, [digits] * len(number)))


def _replace_digits(template: str, replacements: Iterable[str]) -> str:
    replacements = iter(replacements)
    return "".join(next(replacements) if char in digits else char for char in template)


SHIFT_FUNCTIONS = {
    "iban": _shift_iban,
    "card": _shift_card_number,
    "ssn": _shift_ssn,
    "phone": _shift_phone,
    "ipv4": _shift_ipv4,
    "date": _shift_date,
    "email": _shift_email,
}
