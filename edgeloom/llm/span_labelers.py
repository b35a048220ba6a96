"""Candidate PII span extraction and labeling functions, implemented as column expressions.

The patterns use possessive quantifiers and match only from the start of a run, so matching takes
linear time and cannot overflow the stack, even on very long runs of letters or digits.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    flatten,
    forall,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from edgeloom.llm.frames import let, prefix_scan

# Prior accuracy of each labeler.
LABELERS = {"format": 0.9, "gazetteer": 0.8, "context": 0.92, "boundary": 0.85}
SHAPE_FEATURES = ("long", "separated", "quoted")

_CONTEXT_CHARS = 40

# Gazetteers: common top-level domains, card issuer prefixes, calling codes, access key prefixes, given names.
_TOP_LEVEL_DOMAINS = (
    "com|org|net|edu|gov|io|info|eu|uk|de|fr|es|it|nl|ca|au|jp|cn|in|br"
)
_CARD_ISSUER_PREFIXES = "4|5[1-5]|2[2-7]|3[04-8]|6[025]"
_CALLING_CODES = "1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
_KEY_PREFIXES = "AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|[sr]k[-_]|xox[abp]-"
_GIVEN_NAMES = """Ahmed Alice Ana Andrea Anna Anne Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena
    Elizabeth Emily Emma Francisco Hans Isabel Jacques James Jane Javier Jean Jennifer John José Juan Julia Jürgen
    Karen Klaus Laura Linda Lucas Luis Manuel Maria María Marie Mary Michael Michel Mohammed Monika Nathalie Nicolas
    Patricia Paul Pedro Peter Petra Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas William""".split()
# Keywords indicating that the following number or code identifies an object rather than a person.
_NON_PII_KEYWORDS = "version|release|build|order|invoice|isbn|sku|serial|tracking|commit|checksum|sha[0-9]*|md5|digest|hash"


@dataclass(frozen=True)
class SpanKind:
    """The candidate pattern and labeling rules for one kind of PII span.

    `trigger` is a prefilter: texts that do not match it cannot contain a candidate. `format` and
    `gazetteer` label the matched text as true, false or null (abstain), and `cues` are keywords that
    precede such a span. If `certain`, a candidate with a valid format is PII regardless of the other votes.
    """

    name: str
    trigger: str
    pattern: str
    format: Callable[[Column], Column]
    gazetteer: Callable[[Column], Column]
    cues: str
    certain: bool = False


def _extract_digits(found: Column) -> Column:
    return regexp_replace(found, "[^0-9]", "")


def _is_card_number(found: Column) -> Column:
    def passes_luhn(reversed_digits: Column) -> Column:
        def luhn_term(position: Column) -> Column:
            value = (F.ascii(substring(reversed_digits, position, 1)) - ord("0")) * (
                2 - position % 2
            )
            return when(value > 9, value - 9).otherwise(value)

        total = aggregate(
            sequence(lit(1), length(reversed_digits)),
            lit(0),
            lambda acc, i: acc + luhn_term(i),
        )
        return when(length(reversed_digits).between(14, 19), total % 10 == 0).otherwise(
            False
        )

    return let(reverse(_extract_digits(found)), passes_luhn)


def _is_ip_address(found: Column) -> Column:
    return forall(split(found, r"\."), lambda octet: octet.try_cast("double") <= 255)


def _make_regex_labeler(
    yes: str | None = None, no: str | None = None
) -> Callable[[Column], Column]:
    """Build a labeler that returns true if `yes` matches, false if only `no` matches, and null (abstain) otherwise."""
    rules = [
        (pattern, label) for pattern, label in ((yes, True), (no, False)) if pattern
    ]
    return lambda found: coalesce(
        *(when(found.rlike(pattern), label) for pattern, label in rules)
    )


SPAN_KINDS = (
    SpanKind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _make_regex_labeler(yes="@"),
        _make_regex_labeler(
            yes=rf"(?i)\.(?:{_TOP_LEVEL_DOMAINS})$",
            no=r"(?i)\.(?:png|jpe?g|gif|svg|[0-9]+)$",
        ),
        "e-?mail|mail|mailto|contact|courriel|correo",
        certain=True,
    ),
    SpanKind(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip_address,
        _make_regex_labeler(yes=r"^(?!(?:0|127|255)\.)[0-9]{2,3}\.", no="."),
        "ip|ipv4|host|client|address|adresse|dirección",
        certain=True,
    ),
    SpanKind(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        _is_card_number,
        # A third of all numbers start with an issuer prefix, so a positive vote also requires card-style grouping.
        _make_regex_labeler(
            yes=f"^(?={_CARD_ISSUER_PREFIXES})[0-9]{{4}}[ -]",
            no=f"^(?!{_CARD_ISSUER_PREFIXES})",
        ),
        "card|visa|mastercard|amex|kreditkarte|carte|tarjeta",
        certain=True,
    ),
    SpanKind(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: length(_extract_digits(found)).between(10, 15),
        _make_regex_labeler(yes=rf"^\+(?:{_CALLING_CODES})[ (.-].{{6}}", no="^.{0,7}$"),
        "phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
        certain=True,
    ),
    SpanKind(
        "local_phone",
        "[0-9]",
        r"(?=[0-9(])(?<![0-9+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        _make_regex_labeler(yes=r"^\(?[2-9][0-9]{2}[^0-9]+[2-9]"),
        _make_regex_labeler(no=r"^\(?8(?:00|33|44|55|66|77|88)"),
        "phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    ),
    SpanKind(
        "national_id",
        "[0-9]",
        r"(?=[0-9])(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _make_regex_labeler(yes="^(?!000)...-(?!00)..-(?!0000)", no="."),
        _make_regex_labeler(no="^(?:666|9)"),
        "ssn|social security|taxpayer",
    ),
    SpanKind(
        "secret",
        "[0-9]",
        r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+",
        _make_regex_labeler(no="[g-z][a-z]{9}|[-_][a-z]{3,}+[-_][a-z]{3,}+[-_]"),
        _make_regex_labeler(yes=f"^(?:{_KEY_PREFIXES})"),
        "token|key|apikey|secret|password|passwd|bearer|passwort|contraseña",
    ),
    SpanKind(
        "name",
        r"\p{Lu}",
        r"\p{Lu}(?<!\p{L}.)(?!(?<=D)ear |(?<=M)(?:r|rs|s) )\p{Ll}++(?: \p{Lu}\p{Ll}++)++",
        _make_regex_labeler(no=r"^(?:\S++ ){4}|(?:Inc|Ltd|License|Street|University)$"),
        _make_regex_labeler(yes=f"^(?:{'|'.join(_GIVEN_NAMES)}) "),
        "mr|mrs|ms|dr|prof|dear|name|signed|herr|frau|madame|monsieur|señora?",
    ),
)


def _is_preceded_by_keyword(before: Column, keywords: str) -> Column:
    """Return whether a keyword immediately precedes the candidate, ignoring filler such as "number is"."""
    return before.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{keywords})(?:\P{{L}}++(?:number|no|id|is|me|at|on))*+\P{{L}}{{0,5}}\z"
    )


def _build_features(
    kind: SpanKind, found: Column, before: Column, after: Column
) -> Column:
    """Build the feature array: labeler votes (1, -1, or 0 for abstain) followed by binary shape features."""
    context = when(_is_preceded_by_keyword(before, kind.cues), True).when(
        _is_preceded_by_keyword(before, _NON_PII_KEYWORDS), False
    )
    boundary = when(
        before.rlike(r"[\p{L}\p{N}/]\z") | after.rlike(r"[\p{L}\p{N}@]"), False
    )
    labels = (kind.format(found), kind.gazetteer(found), context, boundary)
    votes = [coalesce(2 * label.cast("int") - 1, lit(0)) for label in labels]
    shape_features = (
        length(found) >= 24,
        found.rlike("[ -]"),
        before.rlike(r"""["']\z"""),
    )
    return array(*votes, *(feature.cast("int") for feature in shape_features))


def _find_candidates(kind: SpanKind, text: Column) -> Column:
    """Return the leftmost non-overlapping matches of `kind.pattern` as `(start, end, features)`, or null if none."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            found = matches[i]
            before = right(gaps[i], lit(_CONTEXT_CHARS))
            after = left(gaps[i + 1], lit(1))
            features = let(
                before, lambda context: _build_features(kind, found, context, after)
            )
            return struct(
                (end - length(found)).alias("start"),
                end.alias("end"),
                features.alias("features"),
            )

        offset_deltas = transform(
            matches, lambda found, i: length(gaps[i]) + length(found)
        )
        return transform(prefix_scan(offset_deltas, operator.add), build_span)

    def build_spans_if_matched(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            let(split(text, kind.pattern), lambda gaps: build_spans(matches, gaps)),
        )

    return let(regexp_extract_all(text, lit(kind.pattern), 0), build_spans_if_matched)


def map_candidates(text: Column, convert: Callable[[int, Column], Column]) -> Column:
    """Return an array of `convert(kind_index, candidate)` for all candidates of all kinds in a text."""
    triggers = list(dict.fromkeys(kind.trigger for kind in SPAN_KINDS))

    def map_kind(kind_index: int, trigger_flags: Column) -> Column:
        candidates = when(
            trigger_flags[triggers.index(SPAN_KINDS[kind_index].trigger)],
            _find_candidates(SPAN_KINDS[kind_index], text),
        )
        return transform(candidates, lambda candidate: convert(kind_index, candidate))

    def map_all_kinds(trigger_flags: Column) -> Column:
        return flatten(
            array_compact(
                array(*(map_kind(i, trigger_flags) for i in range(len(SPAN_KINDS))))
            )
        )

    return let(array(*map(text.rlike, triggers)), map_all_kinds)
