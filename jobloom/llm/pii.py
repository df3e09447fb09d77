"""Personal data in texts, found and masked with built-in functions only.

A regular expression proposes spans, a validator such as the Luhn or mod-97 checksum confirms them, and words near
a span raise or lower its score. The patterns use possessive repeats and look-behinds so that they take linear time
and constant stack on any text.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    encode,
    flatten,
    forall,
    get,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from jobloom.llm.columns import pack_rows, let, prefix_sums, text_or_empty, unpack_rows
from jobloom.operators.frames import with_columns_once

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"
MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
SUPPORT, DOUBT = 0.3, 0.2
# Words which suggest that a number nearby names a thing and not a person.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "isbn",
    "order",
    "invoice",
    "serial",
    "sku",
    "tracking",
)


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]+", "")


def _weighted_digit_sum(
    digits: Column, weigh: Callable[[Column, Column], Column]
) -> Column:
    weighed = transform(
        split(digits, ""), lambda digit, at: weigh(F.ascii(digit) - ord("0"), at)
    )
    return aggregate(weighed, lit(0), lambda total, value: total + value)


def is_card_number(match: Column) -> Column:
    """13 to 19 digits that pass the Luhn check."""

    def doubled(digit: Column, at: Column) -> Column:
        return (
            when(at % 2 == 0, digit).when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        )

    digits = _extract_digits(match)
    return length(digits).between(13, 19) & (
        _weighted_digit_sum(reverse(digits), doubled) % 10 == 0
    )


def is_iban(match: Column) -> Column:
    """With its first four characters moved to the end and letters read as 10 to 35, the number is 1 modulo 97."""

    def append(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return length(rotated).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), append) == 1
    )


def is_routing_number(match: Column) -> Column:
    """Nine digits whose sum under the weights 3, 7, 1 ends in zero."""
    return (
        _weighted_digit_sum(match, lambda digit, at: digit * lit([3, 7, 1])[at % 3])
        % 10
        == 0
    )


def is_ip_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda part: part.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def is_phone_number(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


def is_social_security_number(match: Column) -> Column:
    """No part is all zeros, and the first is neither 666 nor above 899."""
    return ~match.rlike("^(000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data. Matches are leftmost and do not overlap; one that fails ``confirm`` is dropped."""

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] | None = None
    supporting_words: Sequence[str] = ()

    def spans(self, text: Column) -> Column:
        """The confirmed matches in order. Their places follow from the lengths of matches and of the gaps between."""

        def located(matches: Column, gaps: Column) -> Column:
            def span(end: Column, at: Column) -> Column:
                found = struct(
                    lit(self.kind),
                    end - length(matches[at]),
                    end,
                    self._score(gaps[at], gaps[at + 1]),
                )
                return when(self.confirm(matches[at]), found) if self.confirm else found

            steps = transform(
                matches, lambda match, at: length(gaps[at]) + length(match)
            )
            return array_compact(transform(prefix_sums(steps), span)).cast(SPANS_SCHEMA)

        def if_any(matches: Column) -> Column:
            found = let(split(text, self.pattern), lambda gaps: located(matches, gaps))
            return when(size(matches) > 0, found).otherwise(array().cast(SPANS_SCHEMA))

        return let(regexp_extract_all(text, lit(self.pattern), 0), if_any)

    def _score(self, before: Column, after: Column) -> Column:
        context = concat_ws(
            " ",
            right(before, lit(CONTEXT_CHARACTERS)),
            left(after, lit(CONTEXT_CHARACTERS)),
        )

        def near(words: Sequence[str]) -> Column:
            return (
                context.rlike(rf"(?iu)(?<!\p{{L}})({'|'.join(words)})(?!\p{{L}})").cast(
                    "int"
                )
                if words
                else lit(0)
            )

        score = (
            self.score
            + SUPPORT * near(self.supporting_words)
            - DOUBT * near(NEGATIVE_CONTEXT_WORDS)
        )
        return F.round(least(score, lit(1.0)), 2)


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_REST_OF_CARD = "[0-9]{3}(?:[ -]?[0-9]{4}){3}"
_CARD_WORDS = (
    "card",
    "visa",
    "mastercard",
    "amex",
    "credit",
    "debit",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "telephone",
    "tel",
    "mobile",
    "call",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_BANK_WORDS = ("iban", "routing", "aba", "bank", "account", "konto", "compte", "cuenta")
_SECRET_WORDS = (
    "token",
    "secret",
    "key",
    "apikey",
    "password",
    "bearer",
    "authorization",
)

# Their scores reach LOWEST_SCORE in any context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        supporting_words=("mail", "email"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.7,
        is_ip_address,
        ("ip", "address", "host"),
    ),
    Recognizer("card", r"[0-9](?:[\x20-]?[0-9])++", 0.7, is_card_number, _CARD_WORDS),
    Recognizer(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, is_phone_number, _PHONE_WORDS
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)",
        0.8,
        is_iban,
        _BANK_WORDS,
    ),
    # A card number next to other digits, such as its expiry date, which the pattern of "card" would swallow.
    Recognizer(
        "card_in_digits",
        rf"[0-9](?<!\w.)(?:(?<=[0-9][ -].){_REST_OF_CARD}(?!\w)|{_REST_OF_CARD}(?=[ -][0-9]))",
        0.5,
        is_card_number,
        _CARD_WORDS,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.5,
        is_social_security_number,
        ("ssn", "social security"),
    ),
    Recognizer(
        "routing_number",
        r"[0-9](?<![\w+-].)[0-9]{8}(?![\w-])",
        0.3,
        is_routing_number,
        _BANK_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+].)[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{4}(?!\w)",
        0.3,
        None,
        _PHONE_WORDS,
    ),
    Recognizer(
        "secret",
        r"(?<![\w-])[\w-]{20,}+",
        0.3,
        lambda match: match.rlike("[0-9][A-Za-z]+[0-9]"),
        _SECRET_WORDS,
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    lowest_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``spans``: kind, start, end (code points, end exclusive) and score, by recognizer and then by start.

    Spans of different kinds may overlap. A null or empty text has none. Every row is treated on its own and keeps
    its other columns, except that an earlier ``spans`` is replaced.
    """
    proposed = concat(*[recognizer.spans(col("text")) for recognizer in recognizers])
    spans = F.filter(proposed, lambda span: span["score"] >= lowest_score)
    return unpack_rows(
        with_columns_once(pack_rows(docs, text_or_empty()), spans=spans),
        spans=col("spans"),
    )


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    lowest_score: float = MIN_SCORE,
) -> DataFrame:
    """The same rows and columns with each span of ``text`` replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans become one mark, named after the first. A text without spans, null included, stays as it is.
    """
    found = detect_pii(pack_rows(docs, "text"), recognizers, lowest_score)
    text, spans = col("text"), col("spans")
    return unpack_rows(
        found, text=when(size(spans) > 0, _mask_spans(text, spans)).otherwise(text)
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Sweep over the edges of the spans: text is kept wherever as many spans have ended as have begun."""

    def edges_of(span: Column, order: Column) -> Column:
        mark = concat(lit("["), upper(span["kind"]), lit("]"))
        ends = (span["start"], 1), (span["end"], -1)
        fields = [
            (
                at.alias("at"),
                lit(step).alias("step"),
                order.alias("order"),
                mark.alias("mark"),
            )
            for at, step in ends
        ]
        return array(*[struct(*edge) for edge in fields])

    def swept(edges: Column, wide: Column) -> Column:
        def between(start: Column, stop: Column) -> Column:
            return decode(
                concat(
                    lit(BOM_UTF32_BE),
                    substring(wide, 4 * start + 1, 4 * (stop - start)),
                ),
                "UTF-32",
            )

        def piece(depth: Column, at: Column) -> Column:
            kept = between(
                edges[at]["at"], coalesce(get(edges, at + 1)["at"], length(text))
            )
            return when(depth == 0, kept).when(
                (depth == 1) & (edges[at]["step"] == 1), edges[at]["mark"]
            )

        pieces = transform(prefix_sums(edges["step"]), piece)
        return concat(between(lit(0), edges[0]["at"]), array_join(pieces, ""))

    # With four bytes to a code point, a piece is cut out without scanning the text before it.
    edges = sort_array(flatten(transform(spans, edges_of)))
    return let(
        edges,
        lambda ordered: let(encode(text, "UTF-32"), lambda wide: swept(ordered, wide)),
    )
