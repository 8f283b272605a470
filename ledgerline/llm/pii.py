"""Personal data in text: patterns propose, checksums confirm, context decides.

Everything is a Spark expression.  ``split`` gives the text between the matches
of a pattern and ``regexp_extract_all`` the matches; walking over both adds up
where each match begins and ends.

The base rules are broad patterns of four kinds.  A broad match can swallow two
items that stand side by side, and then fails its check as a whole, so stricter
patterns look again: numbers written as phone or card numbers usually are, and
bank accounts (IBAN).  Each proposal starts with a score of its own; a passed
checksum (Luhn, or modulo 97) and a telling word shortly before it add to it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id")
#: Characters before a proposal in which a telling word counts.
CONTEXT = 40
#: What may stand between the numbers of a list, all of which its telling word counts for.
LISTED = r"(?i)^(?:[\s,;/&|]|and|or)*$"
CONTEXT_SCORE = 0.3
CHECKSUM_SCORE = 0.4
ACCEPTED = 0.6

_SPAN = "array<struct<start:int,rank:int,end:int>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _card(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)


def _ip(match: Column) -> Column:
    def byte(part: Column) -> Column:
        short = F.regexp_replace(part, "^0+", "")
        return (F.length(short) < 3) | ((F.length(short) == 3) & (short <= "255"))

    return F.forall(F.split(match, r"\."), byte)


def _iban(match: Column) -> Column:
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.length(plain).between(15, 34) & (F.aggregate(F.filter(turned, lambda c: c != ""), F.lit(0), step) == 1)


@dataclass(frozen=True)
class Rule:
    """``pattern`` needs one of the characters in ``needs`` to match at all."""

    kind: str
    pattern: str
    needs: str
    check: Callable[[Column], Column] | None = None
    score: float = 1.0
    words: str = ""


#: Possessive groups (``++``) keep long runs from exhausting the matcher's stack, and the
#: look-behinds let a match begin only where a run does; neither changes what is found.
BASE_RULES = (
    Rule("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Rule("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "[0-9]", _ip),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _card),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "[0-9]", lambda m: F.length(_digits(m)).between(9, 15)),
)
MORE_RULES = (
    Rule("card", r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])", "[0-9]", _card, 0.3, "card|visa|credit"),
    Rule("phone", r"\+[0-9]{1,3} ?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])", "[0-9]", None, 0.6),
    Rule("phone", r"(?<![0-9+(-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])", "[0-9]", None, 0.3, "phone|tel|call|mobile|fax"),
    Rule("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", "[0-9]", _iban, 0.3, "iban|account|bank"),
    Rule("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]", None, 0.3, "ssn|social security|national id"),
)


def _spans(text: Column, rule: Rule) -> Column:
    """Accepted matches of one rule, in order."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    pairs = F.zip_with(matches, F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(matches)),
                       lambda m, gap: F.struct(m.alias("match"), gap.alias("gap")))
    rank = KINDS.index(rule.kind)

    def step(so_far: Column, pair: Column) -> Column:
        start = so_far["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        accepted = F.lit(True) if rule.check is None else rule.check(pair["match"])
        if rule.score < ACCEPTED:
            score = F.lit(rule.score + (CHECKSUM_SCORE if rule.check else 0))
            before = F.right(F.concat(so_far["before"], pair["gap"]), F.lit(CONTEXT))
            near = F.lower(before).rlike(rule.words) | (so_far["near"] & pair["gap"].rlike(LISTED))
            accepted &= (score + F.when(near, CONTEXT_SCORE).otherwise(0.0)) >= ACCEPTED - 1e-9
            before = F.right(F.concat(before, pair["match"]), F.lit(CONTEXT))
        else:
            before, near = F.lit(""), F.lit(False)
        one = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
        spans = F.when(accepted, F.concat(so_far["spans"], one)).otherwise(so_far["spans"])
        return F.struct(end.alias("at"), before.alias("before"), near.alias("near"), spans.alias("spans"))

    none = F.array().cast(_SPAN)
    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.lit(False).alias("near"), none.alias("spans"))
    walked = F.aggregate(pairs, first, step, lambda x: x["spans"])
    return F.when(text.rlike(rule.needs), walked).otherwise(none)


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``base_spans`` and ``spans`` to every row: arrays of ``start``, ``rank`` and ``end``.

    ``rank`` is the kind's place in ``KINDS``; offsets count code points from 0,
    ends are exclusive, and arrays are sorted by start and kind.  ``spans`` holds
    the base spans and those proposals that touch none of them.  A null or empty
    text has none.  Columns named ``base_spans`` or ``spans`` are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    columns = [c for c in docs.columns if c not in ("base_spans", "spans")]
    base = F.array_sort(F.concat(*[_spans(text, r) for r in BASE_RULES]))
    more = F.array_distinct(F.concat(*[_spans(text, r) for r in MORE_RULES]))
    found = docs.select(*columns, base.alias("base_spans"), more.alias("_more"))
    apart = F.filter("_more", lambda m: ~F.exists("base_spans", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    return found.select(*columns, "base_spans", F.array_sort(F.concat("base_spans", apart)).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    kinds = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def step(so_far: Column, span: Column) -> Column:
        before = F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"])
        out = F.when(span["start"] >= so_far["at"], F.concat(so_far["out"], F.array(before, kinds[span["rank"]])))
        return F.struct(F.greatest(so_far["at"], span["end"]).alias("at"), out.otherwise(so_far["out"]).alias("out"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    done = F.aggregate(spans, first, step, lambda x: F.concat(F.array_join(x["out"], ""), F.substring(text, x["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
