"""Format-preserving pseudonymisation of PII using only native Spark expressions.

Each value is matched by a regex, validated, and mapped to a valid value of the same format by a
permutation under a secret key. The mapping is consistent across documents and collision-free, and
needs no lookup table or shuffle. Anyone with the key can reverse it.
"""

import hashlib
from collections.abc import Callable
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakwatch.llm.feistel import Cipher, characters, interleave, let

_YEARS = range(1900, 2101)

# Cycle-walking limit: a date is permuted until valid. Each attempt fails less than 5% of the time.
_MAX_DATE_ATTEMPTS = 24

_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_CLOUD_KEY_PREFIX = "A[KS]IA"

# Matches an identifier containing a credential keyword, up to the start of its value.
_SECRET_WORD = "(?i:password|passwd|secret|token|api[_-]?key)"
_SECRET_NAME = (
    rf"(?:[a-z]++(?=[A-Z]))?{_SECRET_WORD}(?:[_-][A-Za-z\d]++|[A-Z][a-z]++){{0,8}}+"
    r"""["']?[ \t]*+[=:][ \t]*+"""
)

# Treat a plain word after a colon as prose if it is short or the keyword is itself a common word.
_PROSE = (
    rf"(?:(?i:secret|token) ?: ?[A-Za-z][a-z]*+|{_SECRET_WORD} ?: ?[A-Za-z][a-z]{{0,6}}+)"
    r"[.,;:!?]?(?!\S)"
)

# No PII value starts with a plain word followed by another, so most text can be skipped quickly.
_PLAIN_WORD = r"\p{L}\p{Ll}{0,30}+[,.]?\s\p{L}"

# Scrambling is quadratic in the length, so long values are split into 256-character blocks.
# The last block includes the remainder, which might be too short to scramble securely on its own.
_BLOCK = r"(?s).{1,511}+\z|.{256}"

# Countries whose IBANs end with a full four-character group, keyed by IBAN length. Without the
# length, the end of the IBAN is ambiguous when a number or an uppercase word follows.
_IBAN_LENGTHS = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
}


class _PiiType(NamedTuple):
    """A type of PII. ``replace`` returns a value's pseudonym, or null if the value is invalid."""

    name: str
    pattern: str
    replace: Callable[[Column, Cipher], Column]


def pseudonymise(
    docs: DataFrame, key: str, day_first: bool = False, count_as: str | None = None
) -> DataFrame:
    """Pseudonymise the PII in ``text``; ``count_as`` names a column for the replacement count.

    Supports payment cards (Luhn check), IBANs (mod 97), US social security numbers, phone numbers,
    IPv4 addresses, calendar dates from 1900 to 2100, email addresses and credentials. Matches that
    fail validation are left unchanged. ``day_first`` parses 01/02/2000 as 1 February; a date that
    is valid only in the other order falls back to that order. A credential ends at whitespace or
    its closing quote. In a longer sequence of four-digit groups, the first valid window of four
    groups is treated as the card; the remaining groups of any overlapping valid window are also
    replaced.

    Rows are processed independently and all are returned, including duplicates. Null texts stay
    null and long texts are never truncated. Other columns are preserved regardless of name, except
    that a column named by ``count_as`` is overwritten. Empty input produces empty output. A digest
    of the key appears in query plans and is as sensitive as the key, so keep event logs private.
    """
    rows = _replace_pii(docs, key, _build_pii_types(day_first), inverse=False)
    if count_as:
        rows = rows.withColumn("row", F.col("row").withField(count_as, F.col("count")))
    return rows.select("row.*")


def restore(docs: DataFrame, key: str, day_first: bool = False) -> DataFrame:
    """Reverse ``pseudonymise`` using the same key."""
    return _replace_pii(docs, key, _build_pii_types(day_first), inverse=True).select(
        "row.*"
    )


def _build_pii_types(day_first: bool) -> list[_PiiType]:
    """Return the PII types in order of precedence for matches at the same position."""
    date_formats = _date_formats(day_first)
    dates = rf"\d{{4}}-\d\d-\d\d|\d\d?(?:/\d\d?/|\.\d\d?\.| {_MONTH} )\d{{4}}"
    dates += rf"|{_MONTH} \d\d?, \d{{4}}"
    local_phone = r"\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}(?:[ .-]\d{3}[.-]\d{4}| \d{3} \d{4}(?![ -]\d))"
    north_american_phone = rf"(?:\+1[ .-]?)?(?:{local_phone})"
    international_phone = r"\+[1-9](?:[ .()-]{0,2}\d){7,14}(?![./-]\d)"
    # A short value followed by a number or capital may be the first group of a card or similar.
    secret = r""""[^"\n]++"|'[^'\n]++'|\S{6,}+|\S++(?! [\dA-Z(])"""
    credential = (
        rf"{_CLOUD_KEY_PREFIX}[A-Z\d]{{16}}|(?!{_PROSE}){_SECRET_NAME}(?:{secret})"
    )
    # Only try an email match at the start of a run of these characters or after another match.
    local_char = r"[\p{L}\p{M}\d._%+'-]"
    email = rf"(?:(?<!{local_char})|(?<=\G.)){local_char}++@[\p{{L}}\p{{M}}\d.-]+\.\p{{L}}{{2,}}"
    ibans = [
        rf"(?:{countries})\d\d(?: ?[A-Z\d]{{4}}){{{length // 4 - 1}}}"
        for length, countries in _IBAN_LENGTHS.items()
    ]
    ibans.append(r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?")
    # No card starts with 19 or 20, so a preceding year is not mistaken for its first group. A
    # sequence of groups ends before any group that starts another value.
    extra_groups = r"(?:[ -]\d{4}(?![A-Za-z\d@]|-\d\d-|[ -]\d{6}[ -]))*+"
    card = (
        r"\d{13,19}|(?!19|20)\d{4}(?:[ -]\d{6}[ -]\d{4,5}|(?:[ -]\d{4}){3}"
        + extra_groups
        + ")"
    )
    return [
        _PiiType("email", email, _pseudonymise_email),
        _PiiType("secret", credential, _pseudonymise_secret),
        _PiiType("iban", rf"(?=[A-Z]{{2}}\d)(?:{'|'.join(ibans)})", _pseudonymise_iban),
        _PiiType("card", card, _pseudonymise_card_candidates),
        _PiiType(
            "ssn", r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", _pseudonymise_ssn
        ),
        _PiiType(
            "phone",
            f"{north_american_phone}|{international_phone}",
            _pseudonymise_phone,
        ),
        _PiiType(
            "ipv4", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)", _pseudonymise_ipv4
        ),
        _PiiType("date", dates, partial(_date, date_formats)),
    ]


def _date_formats(day_first: bool) -> list[str]:
    """Return the supported date formats. A value uses the first format that round-trips it."""
    days, months = ("d", "dd"), ("M", "MM")
    field_orders = [product(months, days), product(days, months)][
        :: -1 if day_first else 1
    ]
    return [
        "yyyy-MM-dd",
        *(
            f"{first}/{second}/yyyy"
            for order in field_orders
            for first, second in order
        ),
        *(f"{day}.{month}.yyyy" for day, month in product(days, months)),
        *(fmt for day in days for fmt in (f"MMMM {day}, yyyy", f"{day} MMMM yyyy")),
    ]


def _replace_pii(
    docs: DataFrame, key: str, pii_types: list[_PiiType], inverse: bool
) -> DataFrame:
    if not key:
        raise ValueError("key must not be empty")
    cipher = Cipher(F.lit(hashlib.sha256(key.encode()).hexdigest()), inverse)
    any_pii = "|".join(pii_type.pattern for pii_type in pii_types)
    # A match must be a standalone token or the date part of an ISO timestamp.
    end_boundary = r"(?![A-Za-z\d])|(?<=-\d\d)(?=T\d\d:\d\d)"
    pattern = rf"(?<![A-Za-z\d])(?![\s,]|{_PLAIN_WORD})(?:{any_pii})(?:{end_boundary})"

    def pseudonymise_match(value: Column) -> Column:
        result = F.lit(None)
        for pii_type in reversed(pii_types):
            replacement = pii_type.replace(value, cipher.tweaked(F.lit(pii_type.name)))
            result = F.when(
                value.rlike(f"^(?:{pii_type.pattern})$"), replacement
            ).otherwise(result)
        return result

    text = F.col("row.text")
    values = F.zip_with("new", "found", lambda new, old: F.coalesce(new, old))
    count = F.zeroifnull(F.array_size(F.array_compact("new")))
    rewritten = F.when(count > 0, interleave(F.split(text, pattern), values)).otherwise(
        text
    )
    return (
        docs.select(F.struct("*").alias("row"))
        .withColumn("found", F.regexp_extract_all(text, F.lit(pattern), 0))
        .withColumn("new", F.transform("found", pseudonymise_match))
        .select(
            F.col("row").withField("text", rewritten).alias("row"), count.alias("count")
        )
    )


def _scramble_after_prefix(
    prefix_pattern: str, value: Column, scramble: Callable[[Column], Column]
) -> Column:
    prefix = F.regexp_extract(value, f"^(?:{prefix_pattern})", 0)
    return F.concat(prefix, scramble(F.substr(value, F.length(prefix) + 1)))


def _scramble_in_blocks(text: Column, cipher: Cipher) -> Column:
    """Scramble digits and letters of any script, using a separate permutation for each block."""

    def scramble_block(block: Column, index: Column) -> Column:
        return cipher.tweaked(F.when(index > 0, index)).scramble(block, any_script=True)

    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit(_BLOCK), 0), scramble_block), ""
    )


def _pseudonymise_email(value: Column, cipher: Cipher) -> Column:
    """Scramble an email address, preserving only the top-level domain."""
    address, tld = (F.regexp_extract(value, r"(.*)(\..*)", group) for group in (1, 2))
    return F.concat(_scramble_in_blocks(address, cipher), tld)


def _pseudonymise_secret(value: Column, cipher: Cipher) -> Column:
    """Scramble a credential, preserving its name or cloud key prefix."""
    prefix_pattern = f"{_CLOUD_KEY_PREFIX}|{_SECRET_NAME}"
    return _scramble_after_prefix(
        prefix_pattern, value, lambda rest: _scramble_in_blocks(rest, cipher)
    )


def _pseudonymise_phone(value: Column, cipher: Cipher) -> Column:
    """Scramble a phone number, preserving up to two leading digits of the country code."""
    return _scramble_after_prefix(r"\+(?:1|7|\d\d?)", value, cipher.scramble)


def _pseudonymise_card_candidates(value: Column, cipher: Cipher) -> Column:
    """Replace valid cards, checking each four-group window, or the whole value in other formats.

    One window in ten passes the Luhn check by chance, so a valid window that starts inside a card
    may be the real card. Its groups, up to ``suspect_end``, are not left in plaintext.
    """
    is_grouped = value.rlike(r"^\d{4}[ -]\d{4}[ -]")

    def replace_cards(groups: Column) -> Column:
        def process_group(acc: Column, index: Column) -> Column:
            def append_text(text: Column) -> Column:
                return acc.withField("done", F.concat(acc["done"], text))

            number = F.array_join(F.slice(groups, index + 1, 4), "")
            end = index + 4
            is_valid = (~is_grouped | (end <= F.size(groups))) & (
                _luhn_sum(number) == 0
            )
            is_card = is_valid & ~(is_grouped & number.rlike("^(?:19|20)"))
            pseudonym = let(
                number, lambda card_number: _pseudonymise_card(card_number, cipher)
            )
            suspect_end = F.when(is_valid, end).otherwise(acc["suspect_end"])
            return (
                F.when(
                    index < acc["card_end"], acc.withField("suspect_end", suspect_end)
                )
                .when(is_card, append_text(pseudonym).withField("card_end", end))
                .when(
                    index < acc["suspect_end"],
                    append_text(_pseudonymise_card_group(groups[index], cipher)),
                )
                .otherwise(append_text(groups[index]))
            )

        def finish(acc: Column) -> Column:
            return F.when(acc["card_end"] > 0, acc["done"])

        end_fields = (F.lit(0).alias(name) for name in ("card_end", "suspect_end"))
        initial = F.struct(F.lit("").alias("done"), *end_fields)
        return F.aggregate(
            F.sequence(F.lit(0), F.size(groups) - 1), initial, process_group, finish
        )

    pattern = F.when(is_grouped, r"\d{4}[ -]?").otherwise(".+")
    return let(F.regexp_extract_all(value, pattern, 0), replace_cards)


def _pseudonymise_card_group(group: Column, cipher: Cipher) -> Column:
    """Permute a four-digit group, preserving its Luhn sum and whether it starts with 19 or 20."""
    prefix = F.substring(group, 1, 2).cast("int")
    third = F.substring(group, 3, 1).cast("int")
    is_year = prefix.between(19, 20)
    rank = F.when(is_year, prefix - 19).otherwise(F.pmod(prefix - 21, F.lit(100)))

    def format_group(permuted: Column) -> Column:
        new_prefix = F.when(is_year, permuted[0] + 19).otherwise(
            (permuted[0] + 21) % 100
        )
        payload = F.format_string("%02d%d", new_prefix, permuted[1])
        check_digit = F.pmod(
            _luhn_sum(group) - _luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)
        )
        return F.concat(payload, check_digit.cast("string"), F.substr(group, F.lit(5)))

    radices = F.array(F.when(is_year, 2).otherwise(98), F.lit(10))
    return let(cipher.permute(F.array(rank, third), radices), format_group)


def _pseudonymise_card(number: Column, cipher: Cipher) -> Column:
    """Scramble a card number, preserving its two-digit scheme prefix and its Luhn sum.

    In a 16-digit number, each four-digit group preserves its own sum. The same windows of a group
    sequence are therefore valid before and after, which lets ``restore`` locate the card again.
    """
    has_16_digits = F.regexp_count(number, F.lit(r"\d")) == 16
    parts = F.regexp_extract_all(
        number, F.when(has_16_digits, r"\d{4}\D?").otherwise(".+"), 0
    )
    masked = F.transform(parts, lambda part: F.regexp_replace(part, r"\d(?=\D?$)", "#"))
    scrambled = _scramble_after_prefix(
        r"\d\d", F.array_join(masked, ","), cipher.scramble
    )

    def fill_check_digit(old: Column, new: Column) -> Column:
        luhn_delta = _luhn_sum(old) - _luhn_sum(F.translate(new, "#", "0"))
        return F.replace(new, F.lit("#"), F.pmod(luhn_delta, F.lit(10)).cast("string"))

    return F.array_join(
        F.zip_with(parts, F.split(scrambled, ","), fill_check_digit), ""
    )


def _luhn_sum(number: Column) -> Column:
    digits = F.reverse(F.regexp_extract_all(number, F.lit(r"\d"), 0)).cast("array<int>")
    weighted = F.transform(digits, lambda digit, index: digit * (1 + index % 2))
    return F.aggregate(
        weighted, F.lit(0), lambda total, n: (total + n + (n > 9).cast("int")) % 10
    )


def _pseudonymise_iban(value: Column, cipher: Cipher) -> Column:
    """Scramble a valid IBAN, preserving the country code and recomputing the check digits."""
    country = F.substring(value, 1, 2)
    account = F.substr(value, F.lit(5))

    def update_mod97(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    def build_iban(bban: Column) -> Column:
        chars = characters(F.concat(F.replace(bban, F.lit(" ")), country, F.lit("00")))
        check_digits = 98 - F.aggregate(chars, F.lit(0), update_mod97)
        return F.format_string("%s%02d%s", country, check_digits, bban)

    return F.when(
        build_iban(account) == value, let(cipher.scramble(account), build_iban)
    )


def _pseudonymise_ssn(value: Column, cipher: Cipher) -> Column:
    """Permute an SSN within the valid ranges: area 1-899 except 666, group and serial from 1."""
    area, group, serial = (F.split(value, "-")[part].cast("int") for part in range(3))
    digits = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return let(cipher.permute(digits, F.lit([898, 99, 9999])), format_ssn)


def _pseudonymise_ipv4(value: Column, cipher: Cipher) -> Column:
    """Permute an IPv4 address, preserving the width of each octet (0-9, 10-99 or 100-255)."""
    octets = F.split(value, r"\.")
    minimums = F.transform(
        octets, lambda octet: F.lit([0, 10, 100])[F.length(octet) - 1]
    )
    radices = F.transform(
        octets, lambda octet: F.lit([10, 90, 156])[F.length(octet) - 1]
    )
    digits = F.zip_with(octets, minimums, lambda octet, low: octet.cast("int") - low)
    permuted = F.zip_with(
        cipher.permute(digits, radices), minimums, lambda digit, low: digit + low
    )
    return F.array_join(permuted.cast("array<string>"), ".")


def _date(formats: list[str], value: Column, cipher: Cipher) -> Column:
    """Pseudonymise a date string in its own format. The date mapping is the same in all formats."""

    def matches_format(fmt: Column) -> Column:
        parsed = F.call_function("try_to_date", value, fmt)
        return F.year(parsed).between(_YEARS[0], _YEARS[-1]) & (
            format_date(parsed, fmt) == value
        )

    def format_date(date: Column, fmt: Column) -> Column:
        return F.call_function("date_format", date, fmt)

    def replace_date(fmt: Column) -> Column:
        parsed = F.call_function("try_to_date", value, fmt)
        return format_date(
            let(parsed, lambda date: _pseudonymise_date(date, cipher)), fmt
        )

    return F.get(
        F.transform(
            F.slice(F.filter(F.lit(formats), matches_format), 1, 1), replace_date
        ),
        0,
    )


def _pseudonymise_date(date: Column, cipher: Cipher) -> Column:
    """Permute a date so that the result is parsed with the same format.

    The month and day each stay within their original range: 1-9, 10-12 or 13-31.
    """
    components = F.array(F.year(date), F.month(date), F.day(date))

    def select_by_range(*choices: int) -> Column:
        def choose(component: Column) -> Column:
            thresholds_met = [
                (component >= bound).cast("int") for bound in (10, 13, _YEARS[0])
            ]
            return F.lit(list(choices))[sum(thresholds_met)]

        return F.transform(components, choose)

    minimums = select_by_range(1, 10, 13, _YEARS[0])
    radices = select_by_range(9, 3, 19, len(_YEARS))

    def decode_date(digits: Column) -> Column:
        parts = F.zip_with(
            digits, minimums, lambda digit, low: (digit + low).cast("string")
        )
        return F.array_join(parts, "-").try_cast("date")

    def cycle_walk(digits: Column, attempt: Column) -> Column:
        is_done = (attempt > 0) & decode_date(digits).isNotNull()
        return F.when(is_done, digits).otherwise(cipher.permute(digits, radices))

    initial = F.zip_with(
        components, minimums, lambda part, low: (part - low).cast("long")
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(_MAX_DATE_ATTEMPTS)),
        initial,
        cycle_walk,
        decode_date,
    )
