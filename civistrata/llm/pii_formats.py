"""PII formats: detection patterns, validation and format-preserving pseudonymisation."""

import re
import unicodedata
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from ipaddress import IPv6Address
from math import prod

from civistrata.llm.feistel import Permutation

FIRST_DAY = date(1900, 1, 1).toordinal()
LAST_DAY = date(2099, 12, 31).toordinal()
MONTHS = "January February March April May June July August September October November December".split()
FRENCH_MONTHS = "janvier février mars avril mai juin juillet août septembre octobre novembre décembre".split()
GERMAN_MONTHS = "Januar Februar März April Mai Juni Juli August September Oktober November Dezember".split()
SPANISH_MONTHS = "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split()
ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
OCTETS_BY_DIGITS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
HEX_DIGITS = "0123456789abcdef"
SYMBOLS_PER_PERMUTATION = 64


def _permute_symbols(
    permute: Permutation, label: str, symbols: Sequence, alphabets: Sequence[Sequence]
) -> list:
    """Encode each chunk of ``symbols`` as a mixed-radix integer over ``alphabets``, permute it and decode it."""
    permuted = []
    for start in range(0, len(symbols), SYMBOLS_PER_PERMUTATION):
        chunk = slice(start, start + SYMBOLS_PER_PERMUTATION)
        number = 0
        for symbol, alphabet in zip(symbols[chunk][::-1], alphabets[chunk][::-1]):
            number = number * len(alphabet) + alphabet.index(symbol)
        number = permute(f"{label}|{start}", number, prod(map(len, alphabets[chunk])))
        for alphabet in alphabets[chunk]:
            number, index = divmod(number, len(alphabet))
            permuted.append(alphabet[index])
    return permuted


def _get_alphabet(character: str) -> str:
    """Return all characters in the same Unicode category and block of 128 code points.

    A non-alphanumeric character is returned unchanged.
    """
    if not character.isalnum():
        return character
    block_start = ord(character) // 128 * 128
    category = unicodedata.category(character)
    return "".join(
        candidate
        for candidate in map(chr, range(block_start, block_start + 128))
        if unicodedata.category(candidate) == category
    )


def _permute_preserving_format(permute: Permutation, label: str, value: str) -> str:
    return "".join(
        _permute_symbols(
            permute, label, value, [_get_alphabet(character) for character in value]
        )
    )


def _permute_digits(permute: Permutation, label: str, digits: str) -> str:
    return str(permute(label, int(digits), 10 ** len(digits))).zfill(len(digits))


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _apply_layout(
    layout: str, symbols: Iterable[str], placeholder_pattern: str = "[0-9]"
) -> str:
    """Replace the matches of ``placeholder_pattern`` in ``layout`` with ``symbols``, preserving separators."""
    symbol_iter = iter(symbols)
    return re.sub(placeholder_pattern, lambda _: next(symbol_iter), layout)


def _replace_groups(match: re.Match, **replacements: str) -> str:
    """Return the matched text with the named groups replaced."""
    text = match[0]
    for name in sorted(replacements, key=match.start, reverse=True):
        text = (
            text[: match.start(name) - match.start()]
            + replacements[name]
            + text[match.end(name) - match.start() :]
        )
    return text


def compute_luhn_check_digit(payload: str) -> str:
    """Compute the Luhn check digit to append to a card number payload."""
    return str(
        -sum(
            sum(divmod(int(digit) * (2 - i % 2), 10))
            for i, digit in enumerate(payload[::-1])
        )
        % 10
    )


def compute_iban_check_digits(country: str, account: str) -> str:
    """Compute the two mod-97 check digits of an IBAN."""
    return f"{98 - int(''.join(str(int(symbol, 36)) for symbol in account + country + '00')) % 97:02d}"


def _pseudonymise_card(match: re.Match, permute: Permutation) -> str | None:
    digits = _extract_digits(match[0])
    if compute_luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_digits(permute, f"card{digits[0]}", digits[1:-1])
    return _apply_layout(match[0], payload + compute_luhn_check_digit(payload))


def _pseudonymise_iban(match: re.Match, permute: Permutation) -> str | None:
    iban = match[0].replace(" ", "")
    country, account = iban[:2], iban[4:]
    if len(account) < 11 or compute_iban_check_digits(country, account) != iban[2:4]:
        return None
    account = _permute_preserving_format(permute, f"iban{country}", account)
    return _apply_layout(
        match[0],
        country + compute_iban_check_digits(country, account) + account,
        "[0-9A-Z]",
    )


def _pseudonymise_ssn(match: re.Match, permute: Permutation) -> str | None:
    is_valid_ssn = re.compile("(?!000|666|9)...(?!00)..(?!0000)").match
    digits = _extract_digits(match[0])
    if not is_valid_ssn(digits):
        return None
    digits = _permute_digits(permute, "ssn", digits)
    while not is_valid_ssn(digits):
        digits = _permute_digits(permute, "ssn", digits)
    return _apply_layout(match[0], digits)


def _pseudonymise_phone(match: re.Match, permute: Permutation) -> str | None:
    digits = _extract_digits(match[0])
    return _apply_layout(
        match[0], digits[:-10] + _permute_digits(permute, "phone", digits[-10:])
    )


def _pseudonymise_international_phone(
    match: re.Match, permute: Permutation
) -> str | None:
    digits = _extract_digits(match[0])
    if not 8 <= len(digits) <= 15:
        return None
    return _apply_layout(
        match[0],
        digits[:2] + _permute_digits(permute, f"phone{digits[:2]}", digits[2:]),
    )


def _pseudonymise_ipv4(match: re.Match, permute: Permutation) -> str | None:
    parts = match[0].split(".")
    octets = [int(part) for part in parts]
    valid_ranges = [OCTETS_BY_DIGITS[len(part)] for part in parts]
    if not all(
        octet in valid_range for octet, valid_range in zip(octets, valid_ranges)
    ):
        return None
    return ".".join(map(str, _permute_symbols(permute, "ip", octets, valid_ranges)))


def _get_hex_alphabet(symbol: str, digits: str = "0123456789") -> str:
    return next(
        (alphabet for alphabet in (digits, "abcdef", "ABCDEF") if symbol in alphabet),
        symbol,
    )


def _pseudonymise_ipv6(match: re.Match, permute: Permutation) -> str | None:
    """Pseudonymise an IPv6 address without adding or removing leading zeros, so its short and full forms stay equal."""
    try:
        IPv6Address(match[0])
    except ValueError:
        return None
    if len(re.findall("[^:]+", match[0])) < 3 or not _extract_digits(match[0]):
        return None
    leading_flags = (
        not match[0][:i].rpartition(":")[2].strip("0") for i in range(len(match[0]))
    )
    alphabets = [
        _get_hex_alphabet(symbol, "123456789" if is_leading else "0123456789")
        for symbol, is_leading in zip(match[0], leading_flags)
    ]
    return "".join(_permute_symbols(permute, "ipv6", match[0], alphabets))


def _pseudonymise_mac_address(match: re.Match, permute: Permutation) -> str | None:
    if not _extract_digits(match[0]):
        return None
    return "".join(
        _permute_symbols(
            permute,
            "hardware",
            match[0],
            [_get_hex_alphabet(symbol) for symbol in match[0]],
        )
    )


def _date(
    match: re.Match, permute: Permutation, months: Sequence[str] = tuple(MONTHS)
) -> str | None:
    month, day = match["month"], match["day"]
    month_names = months if month in months else [name[:3] for name in months]
    try:
        original_date = date(
            int(match["year"]),
            int(month if month.isdigit() else month_names.index(month) + 1),
            int(day),
        )
    except ValueError:
        return None
    new_date = date.fromordinal(
        FIRST_DAY
        + permute(
            "date", original_date.toordinal() - FIRST_DAY, LAST_DAY - FIRST_DAY + 1
        )
    )
    replacements = {
        "year": str(new_date.year),
        "month": (
            str(new_date.month).zfill(len(month))
            if month.isdigit()
            else month_names[new_date.month - 1]
        ),
        "day": str(new_date.day).zfill(
            len(day) if month.isdigit() or day.startswith("0") else 1
        ),
    }
    if match.groupdict().get("ending"):
        replacements["ending"] = ORDINAL_SUFFIXES.get(new_date.day, "th")
    return _replace_groups(match, **replacements)


def _pseudonymise_email(match: re.Match, permute: Permutation) -> str:
    return _replace_groups(
        match,
        mailbox=_permute_preserving_format(
            permute, f"email{match['host'].lower()}", match["mailbox"]
        ),
    )


def _pseudonymise_secret(match: re.Match, permute: Permutation) -> str:
    """Pseudonymise a credential, preserving whether it is hexadecimal and whether it contains a digit."""

    def get_format_flags(value: str) -> tuple[bool, bool]:
        return not value.strip(HEX_DIGITS), bool(_extract_digits(value))

    value = match["value"]
    expected_flags = is_hex, has_digit = get_format_flags(value)
    alphabets = (
        [HEX_DIGITS if has_digit else "abcdef"] * len(value)
        if is_hex
        else list(map(_get_alphabet, value))
    )
    while True:
        value = "".join(
            _permute_symbols(permute, "hex" if is_hex else "secret", value, alphabets)
        )
        if get_format_flags(value) == expected_flags:
            return _replace_groups(match, value=value)


@dataclass(frozen=True)
class PiiFormat:
    """A type of PII. ``pseudonym`` maps a match of ``pattern`` to a value of the same format, or None if invalid."""

    name: str
    pattern: re.Pattern
    pseudonym: Callable[[re.Match, Permutation], str | None]


def _compile_number_pattern(pattern: str) -> re.Pattern:
    """Compile ``pattern`` with boundary checks so it does not match inside a longer word or a decimal number."""
    return re.compile(
        rf"(?<![0-9A-Za-z])(?<!\d\.)(?:{pattern})(?![0-9A-SU-Za-z]|T(?!\d)|\.\d)",
        re.ASCII,
    )


def _build_named_month_format(
    name: str, layout: str, months: Sequence[str]
) -> PiiFormat:
    """Build a date format from the names in ``months`` and a ``layout`` with day, month and year placeholders."""
    pattern = layout.format(_DAY, f"(?P<month>{'|'.join(months)})", _YEAR)
    return PiiFormat(
        name, _compile_number_pattern(pattern), partial(_date, months=months)
    )


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME_PATTERN = f"(?P<month>{'|'.join(f'{name}|{name[:3]}' for name in MONTHS)})"
_ORDINAL_DAY_PATTERN = f"{_DAY}(?P<ending>st|nd|rd|th)?"
_KEY_PREFIX_PATTERN = "AKIA|ASIA|gh[pousr]_|[sr]k_live_"
_SECRET_NAME_PATTERN = (
    "password|passwd|secret|token|(?:api|access|private|secret)[_-]?key"
)
# These prefixes can also precede ordinary prose, so the value must contain a digit to match.
_LOOSE_PREFIX_PATTERN = rf"(?:{_SECRET_NAME_PATTERN}): ?|\bbearer |\bsk-"
_SECRET_VALUE_PATTERN = r"(?P<value>\w[\w+/-]{7,})"
_ASSIGNMENT_PATTERN = """["']? ?(?:= ?["']?|: ?["'])"""

# Every valid value of every format contains a match of this pattern, so texts and lines without one are skipped.
PII_PREFILTER_PATTERN = f"[0-9@]|{_KEY_PREFIX_PATTERN}|(?i:{_SECRET_NAME_PATTERN})"

# When two valid matches cover the same span, the format listed first takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        re.compile(
            r"(?<!\w)(?P<mailbox>\w[\w.+'-]{0,63})@(?P<host>(?:[\w-]{1,63}\.)+\w{2,})"
        ),
        _pseudonymise_email,
    ),
    PiiFormat(
        "access_key",
        re.compile(
            rf"\b(?:{_KEY_PREFIX_PATTERN})(?P<value>[0-9A-Za-z]{{16,}})", re.ASCII
        ),
        _pseudonymise_secret,
    ),
    PiiFormat(
        "secret",
        re.compile(
            rf"(?ai)(?:{_SECRET_NAME_PATTERN}){_ASSIGNMENT_PATTERN}{_SECRET_VALUE_PATTERN}"
        ),
        _pseudonymise_secret,
    ),
    PiiFormat(
        "loose_secret",
        re.compile(
            rf"(?ai)(?:{_LOOSE_PREFIX_PATTERN})(?=[\w+/-]{{0,255}}\d){_SECRET_VALUE_PATTERN}"
        ),
        _pseudonymise_secret,
    ),
    PiiFormat(
        "iban",
        _compile_number_pattern(
            r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9A-Z]{1,3})?)"
        ),
        _pseudonymise_iban,
    ),
    PiiFormat(
        "card",
        _compile_number_pattern(
            r"\d{13,19}|\d{4}([ .\xa0-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})"
        ),
        _pseudonymise_card,
    ),
    PiiFormat(
        "social_security",
        _compile_number_pattern(r"\d{3}([ -])\d\d\1\d{4}"),
        _pseudonymise_ssn,
    ),
    PiiFormat(
        "phone",
        _compile_number_pattern(
            r"(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        ),
        _pseudonymise_phone,
    ),
    PiiFormat(
        "phone_with_code",
        _compile_number_pattern(r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"),
        _pseudonymise_phone,
    ),
    PiiFormat(
        "foreign_phone",
        _compile_number_pattern(r"\+[2-9](?:(?:[ .-]| ?\(|\) ?)?\d){7,14}"),
        _pseudonymise_international_phone,
    ),
    PiiFormat(
        "ip_address",
        _compile_number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _pseudonymise_ipv4,
    ),
    PiiFormat(
        "ipv6_address",
        _compile_number_pattern(r"(?i:[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}(?:::)?)"),
        _pseudonymise_ipv6,
    ),
    PiiFormat(
        "hardware_address",
        _compile_number_pattern(
            r"(?i:[0-9a-f]{2}([:-])(?:[0-9a-f]{2}\1){4}[0-9a-f]{2})"
        ),
        _pseudonymise_mac_address,
    ),
    PiiFormat(
        "date_year_first",
        _compile_number_pattern(rf"{_YEAR}([-/]){_MONTH}\2{_DAY}"),
        _date,
    ),
    PiiFormat(
        "date_month_first", _compile_number_pattern(f"{_MONTH}/{_DAY}/{_YEAR}"), _date
    ),
    PiiFormat(
        "date_day_first",
        _compile_number_pattern(rf"{_DAY}([-./]){_MONTH}\2{_YEAR}"),
        _date,
    ),
    PiiFormat(
        "date_name_first",
        _compile_number_pattern(
            f"{_MONTH_NAME_PATTERN} {_ORDINAL_DAY_PATTERN},? {_YEAR}"
        ),
        _date,
    ),
    PiiFormat(
        "date_name_second",
        _compile_number_pattern(
            f"{_ORDINAL_DAY_PATTERN} (?:of )?{_MONTH_NAME_PATTERN},? {_YEAR}"
        ),
        _date,
    ),
    _build_named_month_format("date_french", "{} {} {}", FRENCH_MONTHS),
    _build_named_month_format("date_german", r"{}\. {} {}", GERMAN_MONTHS),
    _build_named_month_format("date_spanish", "{} de {} del? {}", SPANISH_MONTHS),
)
