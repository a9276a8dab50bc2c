"""Format-preserving pseudonymization of PII, using only built-in Spark SQL functions.

A value that passes its format's validation is parsed into a vector of digits, each with its own radix. A keyed
Feistel network with digit-wise addition (Bellare, Rogaway and Spies, "The FFX mode of operation", 2010)
permutes all such vectors, and the result is written back in the value's layout. A pseudonym is therefore
valid and as long as the original, equal values get equal pseudonyms in any layout, and different values
never collide. No lookup table or shuffle is needed.
"""

import hashlib
import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.expressions import let

ROUNDS = 10


def feistel(digits: Column, radices: Column, tweak: Column, key: str) -> Column:
    """Encrypt a mixed-radix vector of `digits`. Each key and tweak selects a different permutation.

    The digits at even and odd positions form the two halves. Each round adds a value derived from the
    SHA-256 of one half to each digit of the other.
    """
    key_digest = F.lit(hashlib.sha256(key.encode()).hexdigest())

    def apply_round(state: Column, round_number: Column) -> Column:
        def is_active(index: Column) -> Column:
            return (index + round_number) % 2 == 0

        def shift_digit(digit: Column, index: Column, seed: Column) -> Column:
            shift = F.conv(
                F.substring(F.sha2(F.concat_ws(":", seed, index), 256), 1, 14), 16, 10
            ).cast("bigint")
            return F.when(
                is_active(index), ((digit + shift) % radices[index]).cast("int")
            ).otherwise(digit)

        other_half = F.filter(state, lambda _, index: ~is_active(index)).cast(
            "array<string>"
        )
        seed = F.sha2(
            F.concat_ws(
                ":",
                key_digest,
                tweak,
                radices.cast("array<string>"),
                round_number,
                other_half,
            ),
            256,
        )
        return let(
            seed,
            lambda bound_seed: F.transform(
                state, lambda digit, index: shift_digit(digit, index, bound_seed)
            ),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), digits, apply_round)


def _extract_numbers(value: Column, pattern: str = "[0-9]") -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<int>")


def _interleave(fragments: Column, replacements: Column) -> Column:
    return F.array_join(
        F.zip_with(
            fragments,
            replacements,
            lambda fragment, replacement: F.concat_ws("", fragment, replacement),
        ),
        "",
    )


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the decimal digits of `value` with `digits`, in order."""
    return _interleave(F.split(value, "[0-9]"), digits.cast("array<string>"))


class PiiFormat:
    """Base class for PII formats. By default, any pattern match is valid and all decimal digits are encrypted."""

    name: str
    pattern: str

    def is_valid(self, value: Column) -> Column:
        return F.lit(True)

    def kept(self, value: Column) -> Column:
        """Return the part left in plaintext, which is included in the cipher tweak."""
        return F.lit("")

    def digits(self, value: Column) -> Column:
        return _extract_numbers(value)

    def radices(self, value: Column) -> Column:
        return F.array_repeat(F.lit(10), F.size(self.digits(value)))

    def write(self, value: Column, digits: Column) -> Column:
        return _replace_digits(value, digits)


class Card(PiiFormat):
    """A payment card number with a valid Luhn check digit. The first digit (the card network) is preserved."""

    name = "card"
    pattern = r"[2-6]\d{12,18}|[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}"

    @staticmethod
    def _luhn_sum(digits: Column) -> Column:
        def weight_digit(digit: Column, index: Column) -> Column:
            return (
                F.when(index % 2 == 0, digit)
                .when(digit < 5, 2 * digit)
                .otherwise(2 * digit - 9)
            )

        return F.aggregate(
            F.transform(F.reverse(digits), weight_digit),
            F.lit(0),
            lambda total, term: total + term,
        )

    def is_valid(self, value):
        return self._luhn_sum(_extract_numbers(value)) % 10 == 0

    def kept(self, value):
        return F.substring(value, 1, 1)

    def digits(self, value):
        return _extract_numbers(value.substr(F.lit(2), F.length(value) - 2))

    def write(self, value, digits):
        payload = F.concat(_extract_numbers(self.kept(value)), digits)
        check_digit = F.pmod(
            -self._luhn_sum(F.concat(payload, F.array(F.lit(0)))), F.lit(10)
        )
        return _replace_digits(value, F.concat(payload, F.array(check_digit)))


class Iban(PiiFormat):
    """An IBAN with valid mod-97 check digits. The country code and other letters are preserved."""

    name = "iban"
    pattern = r"[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)"

    @staticmethod
    def _account(value: Column) -> Column:
        return F.substr(value, F.lit(5))

    @staticmethod
    def _remainder(text: Column) -> Column:
        numbers = F.transform(
            F.regexp_extract_all(text, F.lit(r"\w"), 0),
            lambda char: F.conv(char, 36, 10).cast("int"),
        )
        return F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, x: (acc * F.when(x < 10, 10).otherwise(100) + x) % 97,
        )

    def is_valid(self, value):
        return (
            self._remainder(F.concat(self._account(value), F.substring(value, 1, 4)))
            == 1
        )

    def kept(self, value):
        return F.regexp_replace(value, "[^A-Z]", "")

    def digits(self, value):
        return _extract_numbers(self._account(value))

    def write(self, value, digits):
        country = F.substring(value, 1, 2)
        account = _replace_digits(self._account(value), digits)
        check_digits = 98 - self._remainder(F.concat(account, country, F.lit("00")))
        return F.format_string("%s%02d%s", country, check_digits, account)


class Phone(PiiFormat):
    """A North American phone number, or a plus sign followed by 8 to 15 digits, the first of which is preserved."""

    name = "phone"
    pattern = (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+1[ .-]?\d{3}[ .-]?\d{3}[ .-]?\d{4}"
        r"|\+[2-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d"
    )

    def _zone(self, value: Column) -> Column:
        has_zone = value.startswith("+") | (F.size(_extract_numbers(value)) > 10)
        return F.slice(_extract_numbers(value), 1, has_zone.cast("int"))

    def kept(self, value):
        return F.coalesce(F.get(self._zone(value), 0), F.lit(1)).cast("string")

    def digits(self, value):
        return F.slice(_extract_numbers(value), F.size(self._zone(value)) + 1, 15)

    def write(self, value, digits):
        return _replace_digits(value, F.concat(self._zone(value), digits))


class SocialSecurity(PiiFormat):
    """A US Social Security number: area 001 to 899 except 666, with no all-zero part."""

    name = "ssn"
    pattern = r"\d{3}-\d{2}-\d{4}"

    def is_valid(self, value):
        return ~value.rlike("^(000|666|9)|-00-|0000$")

    def digits(self, value):
        parts = _extract_numbers(value, "[0-9]+")
        return F.array(
            parts[0] - 1 - (parts[0] > 666).cast("int"), parts[1] - 1, parts[2] - 1
        )

    def radices(self, value):
        return F.lit([898, 99, 9999])

    def write(self, value, digits):
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


class IpAddress(PiiFormat):
    """An IPv4 address. Each octet keeps its number of digits."""

    name = "ip"
    pattern = r"\d{1,3}(?:\.\d{1,3}){3}"

    @staticmethod
    def _by_width(
        value: Column, if_one_digit: int, if_two_digits: int, if_three_digits: int
    ) -> Column:
        octets = _extract_numbers(value, "[0-9]+")
        return F.transform(
            octets,
            lambda octet: F.when(octet < 10, if_one_digit)
            .when(octet < 100, if_two_digits)
            .otherwise(if_three_digits),
        )

    def is_valid(self, value):
        return (F.array_max(_extract_numbers(value, "[0-9]+")) <= 255) & ~value.rlike(
            r"\b0\d"
        )

    def digits(self, value):
        return F.zip_with(
            _extract_numbers(value, "[0-9]+"),
            self._by_width(value, 0, 10, 100),
            lambda octet, offset: octet - offset,
        )

    def radices(self, value):
        return self._by_width(value, 10, 90, 156)

    def write(self, value, digits):
        octets = F.zip_with(
            digits,
            self._by_width(value, 0, 10, 100),
            lambda digit, offset: digit + offset,
        )
        return F.array_join(octets.cast("array<string>"), ".")


class Date(PiiFormat):
    """A date in the years 1800 to 2199, which span one Gregorian calendar cycle of 189 * 773 days."""

    name = "date"
    pattern = (
        r"\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4}"
    )

    # Slash-separated dates are parsed day-first only if month-first parsing fails.
    _LAYOUTS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy")
    _FIRST_DAY, _ROWS, _COLUMNS = "1800-01-01", 189, 773

    @staticmethod
    def _read(value: Column, date_format: str) -> Column:
        fields = (
            F.substring(value, date_format.index(field) + 1, len(field))
            for field in ("yyyy", "MM", "dd")
        )
        matches_format = value.like(
            "".join("_" if char.isalpha() else char for char in date_format)
        )
        return F.when(matches_format, F.concat_ws("-", *fields).try_cast("date"))

    def _day(self, value: Column) -> Column:
        return F.datediff(
            F.coalesce(
                *(self._read(value, date_format) for date_format in self._LAYOUTS)
            ),
            F.lit(self._FIRST_DAY),
        )

    def is_valid(self, value):
        return let(
            self._day(value), lambda day: day.between(0, self._ROWS * self._COLUMNS - 1)
        )

    def digits(self, value):
        return let(
            self._day(value),
            lambda day: F.array((day / self._COLUMNS).cast("int"), day % self._COLUMNS),
        )

    def radices(self, value):
        return F.lit([self._ROWS, self._COLUMNS])

    def write(self, value, digits):
        iso_date = F.date_add(
            F.lit(self._FIRST_DAY).cast("date"), digits[0] * self._COLUMNS + digits[1]
        ).cast("string")

        def format_date(date_format: str) -> Column:
            template = (
                date_format.replace("yyyy", "$1")
                .replace("MM", "$2")
                .replace("dd", "$3")
            )
            return F.when(
                self._read(value, date_format).isNotNull(),
                F.regexp_replace(iso_date, r"(\d+)-(\d+)-(\d+)", template),
            )

        return F.coalesce(*map(format_date, self._LAYOUTS))


class EmailAddress(PiiFormat):
    """An email address. In the local part, letters map to letters of the same case and digits map to digits."""

    name = "email"
    pattern = r"[A-Za-z\d][\w.%+-]{0,63}+@(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,24}"

    _SYMBOL = "[A-Za-z0-9](?=.*@)"

    def _symbols(self, value: Column) -> Column:
        return F.transform(
            F.regexp_extract_all(value, F.lit(self._SYMBOL), 0),
            lambda symbol: F.ascii(symbol),
        )

    @staticmethod
    def _first_of_class(code: Column) -> Column:
        return (
            F.when(code >= ord("a"), ord("a"))
            .when(code >= ord("A"), ord("A"))
            .otherwise(ord("0"))
        )

    def kept(self, value):
        return F.lower(F.substring_index(value, "@", -1))

    def digits(self, value):
        return F.transform(
            self._symbols(value), lambda code: code - self._first_of_class(code)
        )

    def radices(self, value):
        letter_radix = len(string.ascii_lowercase)
        digit_radix = len(string.digits)
        return F.transform(
            self._symbols(value),
            lambda code: F.when(code >= ord("A"), letter_radix).otherwise(digit_radix),
        )

    def write(self, value, digits):
        symbols = F.zip_with(
            self._symbols(value),
            digits,
            lambda code, digit: F.char(self._first_of_class(code) + digit),
        )
        return _interleave(F.split(value, self._SYMBOL), symbols)


FORMATS = (
    EmailAddress(),
    Iban(),
    Card(),
    Phone(),
    SocialSecurity(),
    Date(),
    IpAddress(),
)

# Don't match inside a longer word or dotted number, but allow a date to be followed by "T" and a time.
_CANDIDATE_PATTERN = (
    r"(?<![A-Za-z\d])(?<!\d\.)(?:"
    + "|".join(fmt.pattern for fmt in FORMATS)
    + r")(?:(?=T\d)|(?![A-Za-z\d]|\.\d))"
)


def _dispatch_by_kind(
    kind: Column, build_expr: Callable[[PiiFormat], Column]
) -> Column:
    return reduce(
        lambda cases, fmt: cases.when(kind == fmt.name, build_expr(fmt)), FORMATS, F
    )


def _detect_kind(value: Column) -> Column:
    def add_case(cases, fmt: PiiFormat) -> Column:
        return cases.when(
            value.rlike(f"^(?:{fmt.pattern})$"), F.when(fmt.is_valid(value), fmt.name)
        )

    return reduce(add_case, FORMATS, F)


def _build_replacement(value: Column, key: str) -> Column:
    """Return a candidate's `kind` and replacement `text`. Invalid candidates are unchanged, with a null kind."""

    def parse_value(fmt: PiiFormat) -> Column:
        tweak = F.concat_ws(":", F.lit(fmt.name), fmt.kept(value))
        return F.struct(
            fmt.digits(value).alias("digits"),
            fmt.radices(value).alias("radices"),
            tweak.alias("tweak"),
        )

    def replace_value(kind: Column) -> Column:
        encrypted = let(
            _dispatch_by_kind(kind, parse_value),
            lambda parsed: feistel(parsed.digits, parsed.radices, parsed.tweak, key),
        )
        pseudonym = let(
            encrypted,
            lambda digits: _dispatch_by_kind(
                kind, lambda fmt: fmt.write(value, digits)
            ),
        )
        return F.struct(
            kind.alias("kind"),
            F.when(kind.isNull(), value).otherwise(pseudonym).alias("text"),
        )

    return let(_detect_kind(value), replace_value)


def pseudonymize_text(text: Column, key: str) -> Column:
    """Return a struct of the pseudonymized `text` and the `kinds` of the replaced values, in order of appearance.

    Anyone with the key can reverse the pseudonyms. Its digest appears in the query plan, so treat plans and
    event logs as being as sensitive as the key.
    """
    if not key:
        raise ValueError("The key must not be empty")

    def apply_replacements(replacements: Column) -> Column:
        new_text = _interleave(F.split(text, _CANDIDATE_PATTERN), replacements["text"])
        return F.struct(
            new_text.alias("text"),
            F.filter(replacements["kind"], lambda kind: kind.isNotNull()).alias(
                "kinds"
            ),
        )

    replacements = F.transform(
        F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 0),
        lambda value: _build_replacement(value, key),
    )
    unchanged = F.struct(
        text.alias("text"), F.array().cast("array<string>").alias("kinds")
    )
    return F.when(
        text.rlike("[0-9@]"), let(replacements, apply_replacements)
    ).otherwise(unchanged)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Return `doc_id`, the pseudonymized `text`, `n_replaced` and the comma-separated distinct `kinds` per row.

    Null text stays null. Rows are processed independently, so duplicate rows and null ids pass through.
    Other columns are ignored.
    """
    pseudonymized_df = docs.select(
        "doc_id",
        F.inline(F.array(pseudonymize_text(F.col("text").cast("string"), key))),
    )
    return pseudonymized_df.select(
        "doc_id",
        "text",
        F.size("kinds").cast("bigint").alias("n_replaced"),
        F.array_join(F.sort_array(F.array_distinct("kinds")), ",").alias("kinds"),
    )


def with_pseudonyms(docs: DataFrame, key: str) -> DataFrame:
    """Pseudonymize the `text` column, preserving text length, all rows and all other columns."""
    return docs.withColumn(
        "text", pseudonymize_text(F.col("text").cast("string"), key)["text"]
    )
