"""Secrets in texts: known forms, and strings that look random.

Known forms are found by pattern. Beyond them, long strings of letters and
digits are judged by the Shannon entropy of a window that slides over them: the
counts of its characters are updated by the one that enters and the one that
leaves. Each class of strings has its own limit. Names made of words have as much
entropy as random letters, but mostly pairs of letters that are common in
words, so a window with many of those does not count. An allow-list suppresses
strings that look random but are public.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, and least length of what counts. Runs that are too short for
#: the last two kinds cannot hold a match that is long enough, so their patterns
#: ask for the length at once.
KINDS = (("assign", ASSIGNMENT, 8), ("access", "AKIA[A-Z0-9]{12,}", 16), ("hex", "[0-9a-f]{32,}", 32))
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
WINDOW = 20
#: Classes of candidates, the first that fits counts, and the least entropy in bits of their windows:
#: what all but 1 in 200 random strings of the class's characters have.
CLASSES = (
    (r"^[0-9_/+-]+$", 2.43), (r"^([0-9a-f_-]+|[0-9A-F_-]+)$", 2.82), (r"^([a-z_/-]+|[A-Z_/-]+)$", 3.14),
    (r"^([a-z0-9_/-]+|[A-Z0-9_/-]+)$", 3.34), (r"^[A-Za-z_/-]+$", 3.52), (r"", 3.58),
)
#: Pairs of letters that are common in words of European languages, and how many of them a random window has at most.
PAIRS = (
    "th he in er an re nd at on nt ha es st en ed to it ou ea hi is or ti as te et ng of al de se le sa si ar ve ra ld ur ll me ne ri ro li la el "
    "ic io ch co ma om ec ss ns us ut em ce ge be ie ei un ue ai ci ac ta tr pe no ho so lo ad ke ct ol il ir ee sc da do na am au fa if ft ts"
)
MOST_PAIRS = 7
#: UUIDs, paths and slugs of ordinary words, and placeholders.
#: Repeats are possessive, so long strings need neither backtracking nor deep recursion.
ALLOWED = r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^/?+(?:[a-z]++|[0-9]{1,8}+)(?:[/_-](?:[a-z]++|[0-9]{1,8}+))++/?+$|example|x{6}|1234567"
#: Windows begin in pieces of this length, which reach far enough to hold them whole.
PIECE = 500


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", allowed: str = ALLOWED) -> DataFrame:
    """The id and the ``secrets`` of each document: start, kind, end.

    Places count characters, and ends are exclusive. Secrets are sorted by start
    and then in the order assign, access, hex, entropy; they may overlap. NULL
    and empty texts have none. Each row is judged alone, whatever its id, and
    other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    found = [_long_enough(_places(F.col("text"), pattern, rank, int(kind == "assign")), least) for rank, (kind, pattern, least) in enumerate(KINDS)]
    random = F.filter(_places(F.col("text"), CANDIDATE, len(KINDS), 0), lambda m: ~m["value"].rlike(allowed) & looks_random(m["value"]))
    names = F.array(*(F.lit(kind) for kind, *_ in KINDS), F.lit("entropy"))
    secrets = F.array_sort(F.concat(*found, random))
    return rows.select("id", secrets.alias("found")).select(
        F.col("id").alias(id_column), F.transform("found", lambda m: F.struct(m["start"].alias("start"), F.get(names, m["rank"]).alias("kind"), m["end"].alias("end"))).alias("secrets")
    )


def _long_enough(matches: Column, least: int) -> Column:
    return F.filter(matches, lambda m: F.length(m["value"]) >= least)


def _places(text: Column, pattern: str, rank: int, group: int) -> Column:
    """All matches, leftmost first and without overlap, with their places.

    A match begins where the text between the matches before it and those
    matches end.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    lengths = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m).alias("length")))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        return F.struct((start + part["length"]).alias("at"), F.when(part["length"].isNull(), state["starts"]).otherwise(F.concat(state["starts"], start.cast("string"), F.lit(" "))).alias("starts"))

    # The state of an aggregate is copied at each step, which is quick for a string and slow for an array.
    starts = F.split(F.rtrim(F.aggregate(lengths, F.struct(F.lit(0).alias("at"), F.lit("").alias("starts")), add, lambda state: state["starts"])), " ")

    def place(start: Column, match: Column) -> Column:
        start = start.cast("int")
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(match["whole"])).alias("end"), match["value"].alias("value"))

    placed = F.zip_with(starts, F.arrays_zip(matches.alias("whole"), values.alias("value")), place)
    return F.when(text.rlike(pattern), placed).otherwise(F.array().cast("array<struct<start:int,rank:int,end:int,value:string>>"))


def looks_random(value: Column) -> Column:
    """Whether some window of a string has the entropy that its class asks for, and few pairs as in words.

    Long strings are judged piece by piece, until one is random.
    """
    limit = F.lit(CLASSES[-1][1])
    for pattern, least in reversed(CLASSES[:-1]):
        limit = F.when(value.rlike(pattern), least).otherwise(limit)
    pieces = F.regexp_extract_all(value, F.lit(f"(?=(.{{1,{PIECE + WINDOW - 1}}}+)).{{1,{PIECE}}}+"), F.lit(1))
    # The limit travels with each piece, so it is found once for a string.
    judged = F.transform(F.arrays_zip(pieces.alias("piece"), F.array(limit).alias("limit")), lambda p: p)
    return F.aggregate(judged, F.struct(F.lit(False).alias("found"), F.lit(0.0).alias("limit")), _judge, lambda state: state["found"])


def _judge(state: Column, part: Column) -> Column:
    limit = F.coalesce(part["limit"], state["limit"])
    return F.struct(F.when(state["found"], True).otherwise(_most_entropy(part["piece"]) >= limit).alias("found"), limit.alias("limit"))


def _most_entropy(value: Column) -> Column:
    """The largest entropy of the windows of a string that have few pairs as in words.

    The entropy of a window of n characters is log2(n) - S / n, where S sums
    c * log2(c) over the counts c of its characters.
    """
    terms = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 2)))
    letters = lambda text: F.regexp_extract_all(text, F.lit("."), F.lit(0))
    codes = F.transform(letters(value), lambda c: F.ascii(c) - 42)
    small = letters(F.lower(value))
    # A separator ends a word, so pairs with one count as common.
    common = F.zip_with(F.concat(F.array(F.lit(None).cast("string")), small), small, lambda a, b: F.coalesce(F.lit(PAIRS).contains(F.concat(a, b)) | F.concat(a, b).rlike("[_/-]"), F.lit(False)).cast("int"))
    late = lambda column: F.concat(F.array_repeat(F.lit(0), WINDOW), column)
    # What enters and leaves the window with each character; the arrays are a window longer than the string.
    pairs = F.zip_with(common, late(F.slice(common, 2, 2 * PIECE)), lambda a, b: F.coalesce(a, F.lit(0)) - F.coalesce(b, F.lit(0)))
    steps = F.zip_with(F.arrays_zip(codes.alias("enters"), late(codes).alias("leaves")), pairs, lambda c, p: F.struct(c["enters"].alias("enters"), c["leaves"].alias("leaves"), p.alias("pairs")))
    # The counts of all characters are the letters of one string, "0" for none, which is quicker to change than an array.
    start = F.struct(F.lit("0" * 81).alias("counts"), F.lit(0.0).alias("s"), F.lit(0).alias("pairs"), F.lit(0).alias("at"), F.lit(1e9).alias("least"))

    def slide(state: Column, step: Column) -> Column:
        enters, leaves = step["enters"], step["leaves"]
        count = lambda code: F.ascii(F.substring(state["counts"], code, F.lit(1))) - 48
        changed = lambda counts, code, by: F.overlay(counts, F.char(count(code) + 48 + by), code, F.lit(1))
        more = F.get(terms, count(enters) + 1) - F.get(terms, count(enters)) + F.when(leaves > 0, F.get(terms, count(leaves) - 1) - F.get(terms, count(leaves))).otherwise(0.0)
        after = changed(state["counts"], enters, 1)
        counts = F.when(enters == leaves, state["counts"]).when(leaves > 0, changed(after, leaves, -1)).otherwise(after)
        s, pairs, at = state["s"] + F.when(enters == leaves, 0.0).otherwise(more), state["pairs"] + step["pairs"], state["at"] + 1
        least = F.when((at >= WINDOW) & (pairs <= MOST_PAIRS), F.least(state["least"], s)).otherwise(state["least"])
        return F.when(enters.isNull(), state).otherwise(F.struct(counts.alias("counts"), s.alias("s"), pairs.alias("pairs"), at.alias("at"), least.alias("least")))

    return math.log2(WINDOW) - F.aggregate(steps, start, slide, lambda state: state["least"]) / WINDOW
