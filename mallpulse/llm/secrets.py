"""Credentials in texts, told apart from published examples by who owns them.

Patterns find candidates.  Each candidate's value is then counted over the whole
corpus: in how many repositories it stands and how many owners these have.  A
value that several owners hold in more than a handful of repositories is a
widely copied example, and so is one in very many repositories, whoever owns
them.  Any other that looks random is taken for a live credential.

Everything is built from Spark SQL functions.  Those give matches but no
positions, so a match's place is the summed length of the pieces before it:
``split`` gives the text between the matches that ``regexp_extract_all`` finds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallpulse.session import materialize

#: Kinds of span in the order that settles equal starts: pattern, group of the value, shortest value.
#: The last two patterns skip to the start of a run of their characters, where a match has to begin.
PATTERNS = {
    "assign": (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{16,}+", 0, 16),
    "opaque": (r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+", 0, 24),
}
KINDS = [*PATTERNS, "live"]
#: Kinds that are reported as they stand; an opaque word counts only once it is found to be live.
BASE = ("assign", "access", "hex")

#: Pairs of letters that make up six sevenths of English text; among random letters they are a fifth.
USUAL_PAIRS = """ab ac ad ai al am an ar as at au be bj bl bu ca ce ch ci ck cl co ct cu da de di do ea ec ed ee ef ei el em en ep er es et ex fi fo fr
    ge ha he hi ho hr ht ia ib ic ie if ig il im in io is it iv je la le li ll lo lu ly ma me mo mp na nc nd ne ng no ns nt ob od om on op or os ot ou ov
    pa pe pl po pr pt qu ra re ri rm ro rr rs rt ry sc se si so sp ss st su ta te th ti to tr ts tt ty ue ul um un ur us ut va ve wh wi wo yo""".split()
#: Values with a larger share of usual pairs are words.  Of twelve random letters, one value in a hundred has it.
USUAL_SHARE = 0.55
#: A value in no more repositories than the first is never an example; one in more than the second always is.
FEW_REPOSITORIES, MANY_REPOSITORIES = 5, 100

#: Matches whose places are found together.  Each is added to a copy of those before it, so that a long list needs short parts.
_PART = 128
#: Code points of text that are masked together, for the same reason.
_STRETCH = 4096


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used in other lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spans_of_kind(text: Column, kind: str) -> Column:
    pattern, group, least = PATTERNS[kind]
    whole, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    pieces = F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), value.alias("value"))
    none = F.array().cast("array<struct<start:int,kind:int,stop:int,value:string>>")

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        stop = start + F.coalesce(F.length(piece["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), stop.alias("stop"), piece["value"].alias("value"))
        return F.struct(stop.alias("at"), F.when(F.length(piece["value"]) >= least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    def move(part: Column, by: Column) -> Column:
        return F.transform(part["spans"], lambda s: F.struct((s["start"] + by).alias("start"), s["kind"].alias("kind"), (s["stop"] + by).alias("stop"), s["value"].alias("value")))

    def place(pieces: Column) -> Column:
        """The spans of each part, counted from its start, and the part's length."""
        return F.transform(F.sequence(F.lit(0), F.size(pieces) - 1, F.lit(_PART)),
                           lambda at: F.aggregate(F.slice(pieces, at + 1, _PART), F.struct(F.lit(0).alias("at"), none.alias("spans")), add))

    def join(parts: Column) -> Column:
        starts = F.aggregate(parts, F.array(F.lit(0)), lambda done, part: F.concat(done, F.array(F.element_at(done, -1) + part["at"])),
                             lambda done: F.slice(done, 1, F.size(done) - 1))
        return F.flatten(F.zip_with(parts, starts, move))

    return F.when(text.rlike(pattern), _once(_once(pieces, place), join)).otherwise(none)


def candidate_spans(text: Column) -> Column:
    """All candidates of a text as (start, kind, stop, value), by start and kind; offsets in code points, the end exclusive."""
    return F.array_sort(F.concat(*(_spans_of_kind(text, kind) for kind in PATTERNS)))


def has_candidates(text: Column) -> Column:
    return F.coalesce(reduce(Column.__or__, (text.rlike(pattern) for pattern, _, _ in PATTERNS.values())), F.lit(False))


def _is_varied(value: Column) -> Column:
    """At least eight different characters."""
    return F.size(F.array_distinct(F.split(value, ""))) >= 8


def _looks_random(span: Column) -> Column:
    """Whether a span's varied value is no word or name.

    Letters mixed with digits are none, nor is an access id.  Other assigned
    values are judged by their pairs of letters.  So are opaque words, which also
    need a capital after a small letter: long words of rarer languages have none.
    """
    value, low = span["value"], F.lower(span["value"])
    usual = F.regexp_count(low, F.lit(f"(?={'|'.join(USUAL_PAIRS)})"))
    unusual = usual <= USUAL_SHARE * F.regexp_count(low, F.lit("(?=[a-z][a-z])"))
    return (value.rlike("[A-Za-z]") & value.rlike("[0-9]") | (span["kind"] == KINDS.index("access"))
            | unusual & ((span["kind"] == KINDS.index("assign")) | (span["kind"] == KINDS.index("opaque")) & value.rlike("[a-z][A-Z]")))


def live_spans(found: DataFrame, max_owners: int = 2) -> DataFrame:
    """(row, live) for the rows of ``found`` (row, repository, owner, spans) that hold live credentials.

    ``live`` maps a stretch of the text, numbered from 0, to the places (start,
    stop) of the live values in it; one that crosses into the next is in both.  Each
    value counts once for a repository; a null owner or repository counts as one of
    its own.  Up to ``max_owners`` owners may hold a live one in
    ``MANY_REPOSITORIES``, more owners in ``FEW_REPOSITORIES``.  A value that a third
    of all rows share is summed up before it is moved.
    """
    each = (found.select("row", "repository", "owner", F.explode("spans").alias("span"))
            .where(_is_varied(F.col("span.value"))).withColumn("digest", F.sha2("span.value", 256)).withColumn("random", _looks_random(F.col("span"))))
    owners = (each.groupBy("digest", "owner", "repository").agg(F.max("random").alias("random"))
              .groupBy("digest", "owner").agg(F.count("*").alias("repositories"), F.max("random").alias("random"))
              .groupBy("digest").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"), F.max("random").alias("random")).where("random").drop("random"))
    few = (F.col("repositories") <= FEW_REPOSITORIES) | (F.col("owners") <= max_owners) & (F.col("repositories") <= MANY_REPOSITORIES)
    place = F.struct((F.col("span.stop") - F.length("span.value")).alias("start"), "span.stop")
    live = each.join(owners.where(few), "digest").select("row", place.alias("place"))
    first, last = (F.floor(at / _STRETCH).cast("int") for at in (F.col("place.start"), F.col("place.stop") - 1))
    return (live.select("row", "place", F.explode(F.sequence(first, last)).alias("stretch"))
            .groupBy("row", "stretch").agg(F.array_sort(F.collect_set("place")).alias("places"))
            .groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("stretch", "places"))).alias("live")))


def _numbered(rows: DataFrame) -> DataFrame:
    return materialize(rows.withColumn("row", F.monotonically_increasing_id()), "candidates")


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """One row (doc_id, spans) for each input row; ``spans`` holds (start, kind, stop), kinds numbered as in ``KINDS``.

    They are all base spans and, as kind ``live``, the values of live credentials.  A
    null or empty text has none.  Repeated rows with one repository name count
    once towards ownership.
    """
    found = _numbered(docs.select("doc_id", F.col(repository).alias("repository"), F.col(owner).alias("owner"), candidate_spans(F.coalesce("text", F.lit(""))).alias("spans")))

    def as_spans(places: Column, kind) -> Column:
        return F.transform(places, lambda s: F.struct(s["start"].alias("start"), kind(s).alias("kind"), s["stop"].alias("stop")))

    base = as_spans(F.filter("spans", lambda s: s["kind"] < len(BASE)), lambda s: s["kind"])
    begun = F.flatten(F.transform(F.map_entries("live"), lambda part: F.filter(part["value"], lambda s: F.floor(s["start"] / _STRETCH) == part["key"])))
    live = as_spans(begun, lambda s: F.lit(KINDS.index("live")))
    return found.join(live_spans(found), "row", "left").select("doc_id", F.array_sort(F.when(F.col("live").isNull(), base).otherwise(F.concat(base, live))).alias("spans"))


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))


def render_spans(spans: Column) -> Column:
    """``kind:start:end`` items joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def _masked(text: Column, live: Column, mark: str) -> Column:
    """``text`` with one ``mark`` for each run of overlapping ``live`` places; works through short stretches of it."""
    def cut(stretch: Column, number: Column) -> Column:
        def add(done: Column, place: Column) -> Column:
            start, stop = place["start"] - number * _STRETCH, place["stop"] - number * _STRETCH
            fresh = start >= done["at"]  # not so if it began in the stretch before, where its mark is
            return F.struct(F.greatest(done["at"], stop).alias("at"),
                            F.when(fresh, F.concat(done["text"], F.substring(stretch, done["at"] + 1, start - done["at"]), F.lit(mark))).otherwise(done["text"]).alias("text"))
        places = F.try_element_at(live, number)
        return F.when(places.isNull(), stretch).otherwise(F.aggregate(
            places, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), add,
            lambda done: F.concat(done["text"], F.substring(stretch, done["at"] + 1, F.lit(_STRETCH)))))
    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_STRETCH}}}"), F.lit(0)), cut), "")


def redact_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every live credential replaced by ``mark``; all rows and columns stay, other texts unchanged."""
    suspect = has_candidates(F.col("text"))
    found = _numbered(docs.where(suspect).select(F.struct("*").alias("doc"), F.col(repository).alias("repository"), F.col(owner).alias("owner"),
                                                 candidate_spans(F.col("text")).alias("spans")))
    text = F.when(F.col("live").isNull(), F.col("doc.text")).otherwise(_masked(F.col("doc.text"), F.col("live"), mark))
    redacted = found.join(live_spans(found), "row", "left").select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")
    return docs.where(~suspect).unionByName(redacted)
