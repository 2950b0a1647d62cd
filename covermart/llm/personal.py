r"""Finding and redacting personal data with column expressions alone.

Format rules find e-mail addresses, IP addresses, payment cards and phone
numbers. Beside them, generators of high recall propose further, overlapping
spans; boosted trees score each from features of its format and context, and a
threshold per kind decides which are added to what the rules found.

The trees learn from the corpus itself: a proposal that is what a rule found
is a positive, all others are negatives. For phone numbers the leading + that
the rule needs is hidden from the features, and words such as "Tel." show how
many numbers are written without it, so those are found as well. Features are
bits, so the whole corpus is summed up in one row for each pattern of bits that
occurs, at most ``2 ** len(FEATURES)`` for each kind, and the trees are fitted to
those counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermart.llm.columns import id_and_text, let, numbered, place

KINDS = ("email", "ip", "card", "phone")

# What the rules match. Each pattern starts where a run of its characters does
# and repeats single characters only, so long texts cost neither quadratic time
# nor stack.
_EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9-]"
          r"(?:[A-Za-z0-9.-](?<!\.\.))*(?<!\.)")
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[0-9 -](?<![ -][ -]))*(?<=[0-9])"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# What the generators propose: anything around an @, and any run of digits with
# or without spaces.
_AROUND_AT = r"(?<![^\s@])[^\s@]++@[^\s@]++"
_DIGITS = r"[+(]{0,2}[0-9][0-9().:-]*[0-9]"
_SPACED_DIGITS = r"[+(]{0,2}[0-9][0-9().: -]*[0-9]"
# Digits without a + that are no phone number: dates and times, and, unless a word for
# calling stands before them, plain numbers, decimals, dotted quads and grouped thousands.
_DATE = r"(?<![0-9])(?:(?:19|20)[0-9]{2}([.-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([.-])[0-9]{1,2}\2(?:19|20)[0-9]{2})(?![0-9])|[0-9]:[0-9]"
_NUMBER = r"^[(]*(?:[1-9][0-9]*|[0-9]+[.][0-9]+|[0-9]+(?:[.][0-9]+){3}|[1-9][0-9]{0,2}(?:[. ][0-9]{3})+)$"
_BOOK = r"(?i)(isbn|issn|doi)[^a-z]*$"
_CALL = r"(?i)(?<![a-z])(tel|phone|telephone|telefon|fon|call|fax|mobil|mobile)[^0-9a-z]*$"
_CONTEXT = r"(?i)(tel|phone|fon|call|fax|mobil|card|visa|iban|konto|mail|contact|host|server|addr)[^0-9]*$"

FEATURES = ("checksum", "marked", "octets", "usual_size", "separated", "context", "touches_before", "touches_after", "one_digit", "call")
_CALLED = 1 << FEATURES.index("call")


def _located(text: Column, pattern: str) -> Column:
    """All matches as ``start, end, found``, in code points from 0. A match is
    the first place after the one before where its string occurs, since any
    earlier place would have matched as well."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.expr("cast(array() as array<struct<start:int,end:int,found:string>>)")

    def step(state: Column, match: Column) -> Column:
        return let(F.call_function("locate", match, text, state["at"]),
                   lambda at: F.struct((at + F.length(match)).alias("at"), F.concat(state["spans"], F.array(F.struct(
                       (at - 1).alias("start"), (at - 1 + F.length(match)).alias("end"), match.alias("found")))).alias("spans")))

    return F.aggregate(found, F.struct(F.lit(1).alias("at"), none.alias("spans")), step, lambda state: state["spans"])


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the check that payment cards carry."""
    def value(i: Column) -> Column:
        digit = F.ascii(F.substring(digits, F.length(digits) - i, F.lit(1))) - 48
        return F.when(i % 2 == 1, F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _octets(found: Column) -> Column:
    return F.forall(F.split(found, "[.]"), lambda part: let(
        F.regexp_replace(part, "^0+", ""), lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255"))))


def _rule_spans(text: Column) -> Column:
    """What the format rules find: ``start, kind, end``, sorted."""
    def valid(pattern: str, kind: int, test) -> Column:
        return F.transform(F.filter(_located(text, pattern), lambda s: test(s["found"])),
                           lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))

    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)")
    size = lambda found: F.length(_digits(found))
    email = F.when(text.contains("@"), valid(_EMAIL, 0, lambda f: F.lit(True))).otherwise(none)
    digits = F.when(text.rlike("[0-9]"), F.concat(
        valid(_IP, 1, _octets),
        valid(_CARD, 2, lambda f: size(f).between(12, 19) & _luhn(_digits(f))),
        valid(_PHONE, 3, lambda f: size(f).between(9, 15)))).otherwise(none)
    return F.sort_array(F.concat(email, digits))


def _proposals(text: Column) -> Column:
    """What the generators propose: ``start, kind, end, bits``."""
    def described(s: Column) -> Column:
        found = s["found"]
        before = F.substring(text, F.greatest(s["start"] - 19, F.lit(1)), F.least(s["start"], F.lit(20)))
        after = F.substring(text, s["end"] + 1, F.lit(1))

        def of(digits: Column) -> Column:
            size = F.length(digits)
            mail, ip = found.contains("@"), found.rlike(r"^[0-9]+([.][0-9]+){3}$")
            kind = (F.when(mail, 0).when(ip, 1).when(found.rlike("^[+(0]"), 3).when(size >= 12, 2).otherwise(3))
            called = ~mail & before.rlike(_CALL)
            other = (kind == 3) & ~found.startswith("+") & (
                (size > 15) | found.rlike(_DATE) | before.rlike(_BOOK) | (found.rlike(_NUMBER) & ~called))
            features = (
                ~mail & (size >= 12) & (size <= 19) & _luhn(digits), mail & found.rlike("@[^@]*[a-z][.][a-z]"),
                ip & _octets(found), F.when(mail, F.length(found) < 50).otherwise((size == 16) | size.between(9, 12)),
                found.rlike("[ ().:-]"), before.rlike(_CONTEXT), before.rlike("[A-Za-z0-9\"@]$"), after.rlike("[A-Za-z0-9\"@]"), digits.rlike("^([0-9])\\1+$"), called)
            bits = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(features)), F.lit(0))
            return F.struct(s["start"].alias("start"), kind.alias("kind"), s["end"].alias("end"), bits.alias("bits"), F.when(other, 0).otherwise(size).alias("size"))

        return let(_digits(found), of)

    none = F.expr("cast(array() as array<struct<start:int,end:int,found:string>>)")
    spans = F.concat(
        F.when(text.contains("@"), _located(text, _AROUND_AT)).otherwise(none),
        F.when(text.rlike("[0-9][0-9().: -]{5}"), F.array_union(_located(text, _DIGITS), _located(text, _SPACED_DIGITS))).otherwise(none))
    plausible = F.filter(F.transform(spans, described), lambda s: (s["kind"] < 2) | s["size"].between(9, 19))
    return F.transform(plausible, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["bits"].alias("bits")))


def _grow(cells: list[tuple], features: list[int], depth: int) -> tuple | float:
    """A regression tree for ``(bits, weight, gradient, curvature)`` cells: a
    leaf's step, or ``(feature, tree if unset, tree if set)``."""
    def gain(part: list[tuple]) -> float:
        return sum(c[2] for c in part) ** 2 / (sum(c[3] for c in part) + 1)

    best = None
    for f in features if depth else ():
        parts = [c for c in cells if not c[0] >> f & 1], [c for c in cells if c[0] >> f & 1]
        if all(parts) and (best is None or gain(parts[0]) + gain(parts[1]) > best[0]):
            best = gain(parts[0]) + gain(parts[1]), f, parts
    if best is None or best[0] <= gain(cells) + 1e-6:
        return 0.5 * sum(c[2] for c in cells) / (sum(c[3] for c in cells) + 1)
    return best[1], _grow(best[2][0], features, depth - 1), _grow(best[2][1], features, depth - 1)


def _value(tree: tuple | float, bits: int) -> float:
    while isinstance(tree, tuple):
        tree = tree[2] if bits >> tree[0] & 1 else tree[1]
    return tree


def _column(tree: tuple | float, bits: Column) -> Column:
    if not isinstance(tree, tuple):
        return F.lit(float(tree))
    return F.when(bits.bitwiseAND(F.lit(1 << tree[0])) != 0, _column(tree[2], bits)).otherwise(_column(tree[1], bits))


def fit_boosting(counts: list[tuple[int, int, int]], rounds: int = 20, depth: int = 3) -> list:
    """Boosted trees for ``(bits, positives, rows)`` counts, by logistic loss."""
    trees: list = []
    score = {bits: 0.0 for bits, _, _ in counts}
    for _ in range(rounds):
        cells = []
        for bits, positives, rows in counts:
            p = 1 / (1 + math.exp(-score[bits]))
            cells.append((bits, rows, positives - rows * p, rows * p * (1 - p)))
        trees.append(_grow(cells, list(range(len(FEATURES))), depth))
        score = {bits: s + _value(trees[-1], bits) for bits, s in score.items()}
    return trees


def _without_mark(counts: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """``counts`` of phone numbers with those that lack the + as positives too:
    what follows a word for calling is a phone number, marked or not, and its
    share of marked ones holds for the other patterns."""
    called = [(positives, rows) for bits, positives, rows in counts if bits & _CALLED]
    marked, rows = sum(p for p, _ in called), sum(n for _, n in called)
    if not marked:
        return [(bits, n if bits & _CALLED else positives, n) for bits, positives, n in counts]
    return [(bits, n if bits & _CALLED else min(n, positives * rows / marked), n) for bits, positives, n in counts]


def fit_selector(docs: DataFrame, precision: float = 0.95) -> dict[int, tuple[list, float]]:
    """For each kind of data, trees and the threshold from which proposals are
    right at least ``precision`` of the time, on documents not fitted to."""
    rows = id_and_text(docs).where(F.col("text").rlike("[0-9@]"))
    spans = rows.select(F.pmod(F.xxhash64("text"), F.lit(4)).alias("part"), _rule_spans(F.col("text")).alias("rules"), F.explode(_proposals(F.col("text"))).alias("s"))
    right = F.exists("rules", lambda r: (r["start"] == F.col("s.start")) & (r["end"] == F.col("s.end")) & (r["kind"] == F.col("s.kind")))
    # What lies within a rule's span is never added, so it says nothing about phone numbers elsewhere.
    apart = ~F.exists("rules", lambda r: (r["start"] < F.col("s.end")) & (F.col("s.start") < r["end"]))
    cells = spans.where((F.col("s.kind") != 3) | right | apart).groupBy("s.kind", "s.bits", (F.col("part") == 0).alias("held")).agg(
        F.sum(right.cast("long")).alias("positives"), F.count(F.lit(1)).alias("rows")).collect()
    selector = {}
    for kind in range(len(KINDS)):
        fitted = [(c["bits"], c["positives"], c["rows"]) for c in cells if c["kind"] == kind and not c["held"]]
        held = [(c["bits"], c["positives"], c["rows"]) for c in cells if c["kind"] == kind and c["held"]]
        if not fitted or not held:
            continue
        if KINDS[kind] == "phone":
            fitted, held = _without_mark(fitted), _without_mark(held)
        trees = fit_boosting(sorted(fitted))
        scored = sorted(((sum(_value(t, bits) for t in trees), positives, n) for bits, positives, n in held), reverse=True)
        threshold, good, total = math.inf, 0, 0
        for score, positives, n in scored:
            good, total = good + positives, total + n
            if score > 0 and good >= precision * total:
                threshold = score
        if threshold < math.inf:
            selector[kind] = trees, threshold - 1e-9
    return selector


def _added(text: Column, rules: Column, selector: dict) -> Column:
    """Proposals that the trees select and no rule's span overlaps; of those
    that overlap each other, the first and then the longest."""
    margin = F.lit(None).cast("double")

    def apart(a: Column, b: Column) -> Column:
        return (a["end"] <= b["start"]) | (b["end"] <= a["start"])

    def chosen(s: Column) -> Column:
        score = margin
        for kind, (trees, threshold) in selector.items():
            score = F.when(s["kind"] == kind, sum((_column(t, s["bits"]) for t in trees), F.lit(-threshold))).otherwise(score)
        return F.coalesce(score >= 0, F.lit(False)) & F.forall(rules, lambda r: apart(s, r))

    def first(spans: Column) -> Column:
        ordered = lambda s: F.struct(s["start"], -s["end"], s["kind"])
        return F.filter(spans, lambda s: ~F.exists(spans, lambda o: ~apart(s, o) & (ordered(o) < ordered(s))))

    spans = let(F.filter(_proposals(text), chosen), first)
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))


def find_personal_data(docs: DataFrame, selector: dict | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text``, ``rules`` (spans the format
    rules find) and ``spans`` (these and the added ones), both arrays of
    ``start, kind, end`` in code points, sorted; ``kind`` indexes ``KINDS``.

    ``selector`` comes from :func:`fit_selector`, by default over ``docs``. A
    null text is an empty one; repeated rows are each searched; other columns
    are dropped.
    """
    source = id_and_text(docs, id_col, text_col)
    selector = fit_selector(source) if selector is None else selector
    rules = source.withColumn("rules", let(F.col("text"), _rule_spans))
    if not selector:
        return rules.withColumn("spans", F.col("rules"))
    added = F.when(F.col("text").rlike("[0-9@]"), _added(F.col("text"), F.col("rules"), selector))
    return rules.withColumn("spans", F.sort_array(F.concat("rules", F.coalesce(added, F.slice("rules", 1, 0)))))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of spans that
    overlap, the first is named and all are removed."""
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        parts = F.when(s["start"] >= state["at"], F.concat(state["parts"], F.array(gap, F.get(names, s["kind"])))).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), parts.alias("parts"))

    done = F.aggregate(spans, start, step, lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def redact_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced; null texts stay null."""
    selector = fit_selector(id_and_text(docs, id_col, text_col))
    text = place(docs, text_col)
    rows = numbered(docs).withColumn("rules", F.when(F.col(text).rlike("[0-9@]"), _rule_spans(F.col(text))))
    spans = F.when(F.col("rules").isNotNull(), F.sort_array(F.concat("rules", _added(F.col(text), F.col("rules"), selector)))) if selector else F.col("rules")
    rows = rows.withColumn("spans", spans)
    return rows.withColumn(text, F.when(F.col("spans").isNull(), F.col(text)).otherwise(redact(F.col(text), F.col("spans")))).drop("rules", "spans").toDF(*docs.columns)
