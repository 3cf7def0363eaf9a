"""Personal data and secrets in texts, found by weak supervision with Spark expressions only.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone
numbers; these spans always count. Wider patterns propose further spans that
may be keys, passwords, bank accounts, or national phone and identity numbers. Three labelers vote on every span: the shape of the
value (regular expressions), known prefixes and number ranges (gazetteer), and
the words before it (context). Expectation-maximisation over the vote patterns
estimates how reliable each labeler is and how likely each span is personal,
without any labelled example; those estimates train a logistic classifier over
the span's features, which decides on the proposed spans.

There are at most 27 vote patterns and 1,728 feature combinations, whatever
the number of documents, so both fits run on small grouped counts.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lastmile.llm.tables import staged

#: Patterns by kind, in the order in which kinds are listed. Runs are matched
#: from their first character and without backtracking, so long ones stay cheap.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]{0,40}[0-9])[A-Za-z0-9_-]{16,}+",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])",
    "number": r"(?<![A-Za-z0-9+.,_/-])(?<![0-9)][ (])\(?[0-9](?:[ ()/-]{0,2}[0-9]){6,14}+(?![A-Za-z0-9_]|[.,/-][0-9])",
    "password": r"(?i)(?<=(?:pass|password|passwd|pwd|token|secret|kennwort|passwort|contraseña)[\"']?\s{0,2}[:=]\s{0,2}[\"']?)"
                r"(?<![^\s\"':=])[^\s\"',;<>:=]{4,}+",
}
KINDS = list(PATTERNS)
BASE_KINDS = KINDS[:4]
CONTEXT_CHARS = 24

IP_PARTS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
SHAPED = r"^(A[KS]IA[0-9A-Z]{16}|gh[opsu]_[A-Za-z0-9]{30,}|sk-[A-Za-z0-9-]{20,}|[0-9a-f]{16,}|[0-9A-F]{16,})$"
#: Identity numbers, and phone numbers with an area code.
GROUPED = r"^([0-9]{3}-[0-9]{2}-[0-9]{4}|\([0-9]{2,5}\) ?[0-9][0-9 /-]{4,}|0[0-9]{1,4}[ /-][0-9][0-9 /-]{4,}|[0-9]{3}[ -][0-9]{3}[ -][0-9]{4})$"
HAS_PASSWORD = r"(?i)(pass|pwd|token|secret|kennwort|contraseña)[a-z]{0,4}[\"']?\s{0,2}[:=]"
PLAIN = r"^[0-9_-]+$|^[A-Za-z]+[_-]?[0-9]{1,4}$|^[a-z]+(-[a-z0-9]+)+$"
#: Prefixes of access keys, card issuers' ranges and common dialling codes.
KNOWN = {
    "email": r"@(gmail|yahoo|hotmail|outlook|icloud|gmx|web|orange)\.",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^\+(1|3[0-9]|4[0-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])",
    "secret": r"^(AKIA|ASIA|gh[opsu]_|sk-|xox[abp]-|AIza|glpat-)",
}
PRIVATE_IP = r"^(0|10|127|192\.168|169\.254)\."
SPEAKS_FOR = (r"(?i)(mail|contact|phone|tel|call|fon|mobile|card|visa|iban|host|ip|pass|password|passwd|pwd|"
              r"token|secret|key|credential|kennwort|passwort|contraseña|ssn)[\s\"':=(]{0,6}$")
SPEAKS_AGAINST = r"(?i)(isbn|issn|doi|version|page|figure|table|chapter|commit|order|part)[\s\"':=#(]{0,6}$"
GROUP = 200  # spans gathered at once
LABELERS = ["shape", "known", "context"]
#: Votes expected of a labeler on spans that are personal, as a number of observations each.
EXPECTED = {1: 12, 0: 7, -1: 1}
FEATURES = [f"{name}_{side}" for name in LABELERS for side in ("for", "against")] + ["long", "hex", "capitals", "proposed"]


def _spans(text: Column, kind: str, present: Column) -> Column:
    """Matches of one kind in ``text``: ``start``, ``end``, the value and the words before it."""
    pattern = F.lit(PATTERNS[kind])
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.split(text, PATTERNS[kind], -1)  # gaps lie between matches, so lengths give positions
    pairs = F.zip_with(values, F.slice(gaps, 1, F.size(values)), lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
    placed = _carried(pairs, F.lit(0), "struct<start:int,end:int,value:string,before:string>", lambda end, x: F.struct(
        (end + F.length(x.gap) + F.length(x["value"])).alias("state"), F.struct(
            (end + F.length(x.gap)).alias("start"), (end + F.length(x.gap) + F.length(x["value"])).alias("end"),
            x["value"].alias("value"), F.right(x.gap, F.lit(CONTEXT_CHARS)).alias("before")).alias("result")))
    checks = {
        "ip": lambda s: s["value"].rlike(IP_PARTS),
        "card": lambda s: F.call_function("luhn_check", F.regexp_replace(s["value"], "[ -]", "")),
        "phone": lambda s: F.length(F.regexp_replace(s["value"], "[^0-9]", "")).between(9, 15),
    }
    kept = F.filter(placed, checks[kind]) if kind in checks else placed
    return F.when(present, F.transform(kept, lambda s: F.struct(
        s.start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s.end.alias("end"),
        s["value"].alias("value"), s.before.alias("before"))))


def _vote(support: Column, against: Column) -> Column:
    return F.when(support, 1).when(against, -1).otherwise(0)


def _judged(span: Column) -> Column:
    """A span without its text, but with the labelers' votes and its features."""
    value, before = span["value"], span.before
    proposed = span.kind >= len(BASE_KINDS)
    number = span.kind == KINDS.index("number")
    known = reduce(lambda a, b: a | b, [(span.kind == KINDS.index(k)) & value.rlike(p) for k, p in KNOWN.items()])
    return F.struct(
        span.start.alias("start"), span.kind.alias("kind"), span.end.alias("end"),
        _vote(~proposed | (span.kind == KINDS.index("iban")) | F.when(number, value.rlike(GROUPED)).otherwise(value.rlike(SHAPED)),
              number | value.rlike(PLAIN)).alias("shape"),
        _vote(known, (span.kind == KINDS.index("ip")) & value.rlike(PRIVATE_IP)).alias("known"),
        _vote(before.rlike(SPEAKS_FOR), before.rlike(SPEAKS_AGAINST)).alias("context"),
        (F.length(value) >= 20).cast("int").alias("long"),
        value.rlike("^[0-9a-fA-F]+$").cast("int").alias("hex"),
        value.rlike("^[A-Z0-9]+$").cast("int").alias("capitals"),
        proposed.cast("int").alias("proposed"))


def candidate_spans(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``docs`` in a struct ``row``, and the judged spans of ``text``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    has_digit, has_at = text.rlike("[0-9]"), F.contains(text, F.lit("@"))
    present = {"email": has_at, "password": text.rlike(HAS_PASSWORD)}
    found = [_spans(text, kind, present.get(kind, has_digit)) for kind in KINDS]
    empty = F.expr("cast(array() as array<struct<start:int,kind:int,end:int,value:string,before:string>>)")
    rows = docs.select(F.struct(*keep).alias("row"), F.concat(*[F.coalesce(f, empty) for f in found]).alias("spans"))
    return rows.select("row", F.transform("spans", _judged).alias("spans"))


def estimate_reliabilities(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a span with given votes is personal, by expectation-maximisation.

    ``patterns`` holds each vote pattern with its count. Each labeler has a
    chance of every vote for either truth. Made-up observations, ``EXPECTED``,
    say beforehand that labelers are right more often than wrong; they settle
    the matter where the texts hold only one kind of span. A vote may turn out
    to be worth nothing, but never to mean its opposite.
    """
    belief = {votes: 1 / (1 + math.exp(-2.0 * sum(votes))) for votes, _ in patterns}
    for _ in range(rounds):
        total = {truth: float(sum(EXPECTED.values())) for truth in (0, 1)}
        seen = {(truth, j, vote): float(EXPECTED[vote if truth else -vote])
                for truth in (0, 1) for j in range(len(LABELERS)) for vote in (-1, 0, 1)}
        for votes, count in patterns:
            for truth, share in ((1, belief[votes]), (0, 1 - belief[votes])):
                total[truth] += count * share
                for j, vote in enumerate(votes):
                    seen[truth, j, vote] += count * share
        for votes, _ in patterns:
            odds = math.log(total[1] / total[0])
            for j, vote in enumerate(votes):
                worth = math.log(seen[1, j, vote] / total[1]) - math.log(seen[0, j, vote] / total[0])
                odds += vote * max(0.0, vote * worth)
            belief[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return belief


def feature_values(row: Row) -> list[int]:
    votes = [int(row[name] == side) for name in LABELERS for side in (1, -1)]
    return votes + [row.long, row.hex, row.capitals, row.proposed]


def train_classifier(examples: list[tuple[list[int], float, int]], steps: int = 400) -> list[float]:
    """Logistic-regression weights (the constant last) from features, target probability and count."""
    total = sum(count for _, _, count in examples) or 1
    weights = [0.0] * (len(FEATURES) + 1)
    for _ in range(steps):
        slope = [0.001 * w for w in weights]
        for features, target, count in examples:
            x = [*features, 1]
            error = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x)))) - target
            for i, v in enumerate(x):
                slope[i] += count * error * v / total
        weights = [w - 2.0 * s for w, s in zip(weights, slope)]
    return weights


def fit(candidates: DataFrame) -> list[float]:
    """Classifier weights learned from the spans of :func:`candidate_spans` alone."""
    names = [*LABELERS, "long", "hex", "capitals", "proposed"]
    groups = (candidates.select(F.explode("spans").alias("span")).groupBy(*[F.col(f"span.{n}") for n in names])
              .count().collect())
    votes: dict[tuple[int, ...], int] = {}
    for g in groups:
        key = tuple(g[name] for name in LABELERS)
        votes[key] = votes.get(key, 0) + g["count"]
    belief = estimate_reliabilities(sorted(votes.items()))
    return train_classifier([(feature_values(g), belief[tuple(g[n] for n in LABELERS)], g["count"])
                             for g in sorted(groups)])


def _accepted(weights: list[float]):
    def accept(span: Column) -> Column:
        values = [(span[name] == side).cast("double") for name in LABELERS for side in (1, -1)]
        values += [span[name].cast("double") for name in FEATURES[2 * len(LABELERS):]]
        margin = reduce(lambda a, b: a + b, [F.lit(w) * v for w, v in zip(weights, values)], F.lit(weights[-1]))
        return (span.kind < len(BASE_KINDS)) | (margin > 0)

    return accept


def _proposed(span: Column) -> Column:
    return span.kind >= len(BASE_KINDS)


def _places(spans: Column) -> Column:
    """Start, kind and end of spans, in this order."""
    return F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end"))))


def _once(value: Column, use) -> Column:
    """``use(value)``, with the value computed once, however often or in whatever loop it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _carried(items: Column, state: Column, result: str, step) -> Column:
    """Results of going through ``items`` with a state; ``step(state, item)`` gives a struct (state, result).

    Results are gathered in groups, as adding to a list copies it.
    """
    none = F.expr(f"cast(array() as array<{result}>)")
    groups = _once(items, lambda found: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(found) / GROUP).cast("int")), lambda i: F.slice(found, i * GROUP + 1, GROUP)))

    def joined(done: Column, new: Column, add) -> Column:
        return _once(new, lambda n: F.struct(n.state.alias("state"), add(done.found, n).alias("found")))

    def in_group(done: Column, group: Column) -> Column:
        inner = F.aggregate(group, F.struct(done.state.alias("state"), none.alias("found")),
                            lambda d, item: joined(d, step(d.state, item), lambda found, n: F.array_append(found, n.result)))
        return joined(done, inner, lambda found, n: F.array_append(found, n.found))

    empty = F.expr(f"cast(array() as array<array<{result}>>)")
    return F.flatten(F.aggregate(groups, F.struct(state.alias("state"), empty.alias("found")), in_group).found)


def _without_overlaps(spans: Column) -> Column:
    """Leave out proposed spans that touch a fixed one or lie within one of an earlier kind.

    The spans are gone through twice in order of place: backwards for the start
    of the next fixed span, then forwards for the furthest end of each kind.
    """
    ahead = _carried(F.reverse(_places(spans)), F.lit(1 << 30), "struct<start:int,kind:int,end:int,next:int>", lambda start, s: F.struct(
        F.when(_proposed(s), start).otherwise(s.start).alias("state"),
        F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end"), start.alias("next")).alias("result")))

    def judge(ends: Column, s: Column) -> Column:
        touches = (s.next < s.end) | (F.array_max(F.slice(ends, 1, len(BASE_KINDS))) > s.start)
        inside = F.array_max(F.slice(ends, 1, s.kind)) >= s.end
        moved = F.transform(ends, lambda end, kind: F.when(kind == s.kind, F.greatest(end, s.end)).otherwise(end))
        return F.struct(moved.alias("state"), F.struct(
            s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end"), (~_proposed(s) | ~(touches | inside)).alias("free")).alias("result"))

    judged = _carried(F.reverse(ahead), F.array_repeat(F.lit(-1), len(KINDS)), "struct<start:int,kind:int,end:int,free:boolean>", judge)
    return _places(F.filter(judged, lambda s: s.free))


def find_personal_data(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Return ``(row, spans)`` for every row: its ``keep`` columns and the personal data in ``text``.

    ``spans`` holds ``start``, ``kind`` (an index into ``KINDS``) and ``end``
    in code points, in that order. Spans of the fixed patterns are always
    kept; a proposed one is kept if the classifier accepts it and it touches
    none of those, nor lies within one of an earlier kind. Null and empty texts have no spans; repeated rows each get
    their own result.
    """
    candidates = staged(candidate_spans(docs, keep), "personal_data")
    chosen = candidates.select("row", F.filter("spans", _accepted(fit(candidates))).alias("spans"))
    return chosen.select("row", F.when(F.exists("spans", _proposed), _without_overlaps(F.col("spans")))
                         .otherwise(_places(F.col("spans"))).alias("spans"))


def of_kind(spans: Column, name: str) -> Column:
    return F.filter(spans, lambda s: s.kind == KINDS.index(name))


def kind_name(kind: Column) -> Column:
    return F.element_at(F.array(*[F.lit(k) for k in KINDS]), kind + 1)


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind_name(s.kind), s.start, s.end)), ",")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets; all rows and columns stay."""
    found = find_personal_data(docs, docs.columns)
    text = F.col("row.text")
    masked = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit("").alias("text")),
        lambda done, s: F.when(s.end <= done.end, done).otherwise(F.struct(
            s.end.alias("end"),
            F.concat(done.text, F.substring(text, done.end + 1, F.greatest(s.start - done.end, F.lit(0))),
                     F.lit("["), F.upper(kind_name(s.kind)), F.lit("]")).alias("text"))),
        lambda done: F.concat(done.text, F.substring(text, done.end + 1, F.length(text))))
    return found.select(*[F.when(F.size("spans") > 0, masked).otherwise(text).alias(c) if c == "text"
                          else F.col(f"row.`{c}`") for c in docs.columns])
