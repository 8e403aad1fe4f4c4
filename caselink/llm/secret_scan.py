"""Find secrets in texts through an inverted index of trigrams.

Each rule is a regular expression.  From it follows a condition on trigrams
that every match must contain, such as "tok", "oke" and "ken".  The index maps
trigrams to texts; intersecting its postings leaves the texts a rule can match
at all, and only those are searched with the expression.  Rules without a
mandatory trigram search every text.

All steps are built-in DataFrame functions.

Defined results: null and empty texts hold no secrets; repeated rows each get
their result; positions count code points, and ends are exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPELLINGS = 64


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches count if the group has enough characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=20),
    SecretRule("hex", r"[0-9a-f]{24,}", least=24),
)
RULES = (
    *BASE_RULES,
    # Up to the end line; without one, the lines that hold nothing but key text.
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=,:\s\\-]*?-----END [A-Z ]*PRIVATE KEY-----|(?:\s*[\r\n]+[A-Za-z0-9+/=]+(?=\s*(?:[\r\n]|$))){0,1000})",
    ),
    SecretRule("forge_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
)
SPANS = "array<struct<kind:string,start:int,end:int>>"


def _spellings(node: tuple) -> set[str] | None:
    """Every text a parsed element can match, or None if there are too many."""
    kind, value = str(node[0]), node[1]
    if kind == "LITERAL":
        return {chr(value)}
    if kind == "IN":
        if any(str(k) != "LITERAL" for k, _ in value):
            return None
        return {chr(c) for _, c in value}
    if kind == "SUBPATTERN":
        return _sequence_spellings(value[-1])
    if kind == "BRANCH":
        branches = [_sequence_spellings(b) for b in value[1]]
        return None if None in branches else set().union(*branches)
    if kind == "MAX_REPEAT" and value[1] <= 2:
        once = _sequence_spellings(value[2])
        if once is not None:
            return {"".join(p) for n in range(value[0], value[1] + 1) for p in product(once, repeat=n)}
    return None


def _sequence_spellings(items: list[tuple]) -> set[str] | None:
    found = {""}
    for item in items:
        more = _spellings(item)
        if more is None or len(found) * len(more) > SPELLINGS:
            return None
        found = {a + b for a, b in product(found, more)}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; each match of ``pattern`` contains all of one set.

    An empty list means that the pattern has no mandatory trigram.
    """
    queries = [frozenset()]
    run = {""}
    for item in [*_parser.parse(pattern), None]:
        more = _spellings(item) if item else None
        if more is not None and len(run) * len(more) <= SPELLINGS:
            run = {a + b for a, b in product(run, more)}
            continue
        needed = {frozenset(s[i : i + 3].lower() for i in range(len(s) - 2)) for s in run}
        needed = {n for n in needed if not any(other < n for other in needed)}
        if len(queries) * len(needed) <= SPELLINGS:
            queries = [a | b for a, b in product(queries, needed)]
        run = more or {""}
    return [] if frozenset() in queries else sorted(set(queries), key=sorted)


def trigram_postings(texts: DataFrame, key: Column, text: Column, trigrams: list[str]) -> DataFrame:
    """The inverted index: one row for each trigram (of those asked for) and text holding it."""
    lower = F.lower(text)
    held = F.array_compact(F.array(*(F.when(F.contains(lower, F.lit(t)), F.lit(t)) for t in trigrams)))
    return texts.select(key.alias("key"), F.explode(held).alias("trigram"))


def rule_candidates(postings: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """Intersect postings: per text key, the ``rules`` whose trigram query it meets."""
    wanted = [(kind, n, t, len(q)) for kind, sets in queries.items() for n, q in enumerate(sets) for t in q]
    terms = postings.sparkSession.createDataFrame(wanted, "rule string, query int, trigram string, size int")
    met = postings.join(F.broadcast(terms), "trigram").groupBy("key", "rule", "query").agg(
        F.count_distinct("trigram").alias("met"), F.first("size").alias("size")
    )
    return met.where("met = size").groupBy("key").agg(F.collect_set("rule").alias("rules"))


def match_spans(text: Column, rule: SecretRule) -> Column:
    """Spans of the leftmost, non-overlapping matches of a rule.

    Built-in functions return matched texts but no positions, so these follow
    from the lengths of the matches and of the text between them.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    between = F.split(text, rule.pattern, -1)
    pieces = F.arrays_zip(between.alias("before"), matches.alias("found"), values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.length(piece["before"])
        end = begin + F.length(F.coalesce(piece["found"], F.lit("")))
        span = F.struct(F.lit(rule.kind).alias("kind"), begin.alias("start"), end.alias("end"))
        counts = F.length(piece["value"]) >= rule.least
        return F.struct(end.alias("at"), F.when(counts, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    found = F.aggregate(pieces, start, step, lambda done: done["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(SPANS))


def find_secrets(
    documents: DataFrame, text_column: str = "text", id_column: str = "doc_id", rules: tuple[SecretRule, ...] = RULES
) -> DataFrame:
    """Add ``secrets``: kind, start and end of every secret, by start, then rule order.

    An existing column named ``secrets`` is replaced; columns of any other name stay.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    trigrams = sorted({t for sets in queries.values() for q in sets for t in q})
    text = F.coalesce(F.col(text_column), F.lit(""))
    # Equal keys of different rows only add candidates, which are searched anyway.
    key = F.xxhash64(F.col(id_column), text)
    keyed = documents.drop("secrets").select(F.struct("*").alias("row"), key.alias("key"))
    if trigrams:
        indexed = {k: q for k, q in queries.items() if q}
        keyed = keyed.join(rule_candidates(trigram_postings(documents, key, text, trigrams), indexed), "key", "left")
    else:
        keyed = keyed.withColumn("rules", F.array().cast("array<string>"))
    text = F.coalesce(F.col("row")[text_column], F.lit(""))
    none = F.array().cast(SPANS)
    found = [
        F.when(F.array_contains("rules", r.kind), match_spans(text, r)).otherwise(none) if queries[r.kind] else match_spans(text, r)
        for r in rules
    ]
    place = F.create_map(*(F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)))

    def order(a: Column, b: Column) -> Column:
        by_start = a["start"] - b["start"]
        return F.when(by_start != 0, by_start).otherwise(place[a["kind"]] - place[b["kind"]])

    return keyed.select("row.*", F.array_sort(F.concat(*found), order).alias("secrets"))


def mask_secrets(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mask``; overlapping ones share a mask."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        out = F.when(span["start"] >= done["at"], F.concat(done["out"], kept, F.lit(mask))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), out.alias("out"))

    masked = F.aggregate(secrets, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, masked).otherwise(text)


def spans_text(secrets: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
