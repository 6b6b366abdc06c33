"""Find personal data by fixed forms and by the contexts those appear in.

Emails, network addresses, card and phone numbers with a known form are the seeds. The
words around a seed make a lexical pattern. Patterns and the identifiers they surround form
a graph: a pattern is as reliable as its identifiers, an identifier as likely as its
patterns. Spark passes scores along the edges for a few turns, and identifiers of unknown
form that stand in reliable patterns are added. Such an identifier is a word, or a run of
neighbouring words with digits, as numbers are often written in groups. Everything is
built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countwise.llm import repeats
from countwise.session import checkpoint_root
from countwise.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
TURNS = 3
MIN_SEEDS = 3  # different seeds that a pattern must surround
RELIABLE = 0.8

_CONTEXT = 60  # characters kept on either side of a match
# Possessive quantifiers keep long runs of digits or letters from being tried again and
# again. An email starts where a run of its characters does, or where the last one ended.
_LOCAL = "[A-Za-z0-9._%+-]"
_FORMS = (
    rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"[0-9]++(?:\.[0-9]++){3}",
    r"[0-9](?:[ -]?+[0-9])++",
    r"\+[0-9][ ().0-9-]+[0-9]",
)
_WORD = r"[^\x20\x09-\x0D]"
_IDENTIFIER = rf"(?:(?![0-9@]){_WORD})*+[0-9@]{_WORD}*+"  # a word with a digit or an @
# Neighbouring words with digits on one line; a comma or the like ends the run.
_GROUP = rf"(?:(?![0-9@]){_WORD})*+[0-9](?:(?!@){_WORD})*+(?!@)"
_GROUPS = rf"(?<!{_WORD}){_GROUP}(?:(?<![,;:])[\x20\x09]++{_GROUP})++"
_GROUPED = rf"[0-9](?:(?![0-9]){_WORD})*+[\x20\x09]++(?:(?![0-9]){_WORD})*+[0-9]"
_NEEDED = ("@", "[0-9]\\.[0-9]", "[0-9][ -]?[0-9]", "\\+[0-9]", "[0-9@]", _GROUPED)


def _found(text: Column, kind: int, form: str) -> Column:
    """Matches of a form: their place among all, the characters since the last one, the
    value, and the text on both sides."""
    values, between = F.regexp_extract_all(text, F.lit(form), F.lit(0)), F.split(text, form, -1)
    rows = F.transform(
        values,
        lambda value, i: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("i"),
            F.length(F.get(between, i)).alias("gap"),
            value.alias("value"),
            F.right(F.get(between, i), F.lit(_CONTEXT)).alias("before"),
            F.left(F.get(between, i + 1), F.lit(_CONTEXT)).alias("after"),
        ),
    )
    return F.when(text.rlike(_NEEDED[kind]), rows)


def _passes_luhn(digits: Column) -> Column:
    """Check digit of a card number: from the right, every second digit is doubled and
    its digits are added."""
    places = F.split(F.reverse(digits), "")
    total = F.aggregate(
        F.transform(
            F.filter(places, lambda d: d != ""),
            lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
                2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)
            ),
        ),
        F.lit(0),
        lambda a, b: a + b,
    )
    return total % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    byte = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (
        F.when(kind == 0, True)
        .when(kind == 1, value.rlike(rf"^{byte}(?:\.{byte}){{3}}$"))
        .when(kind == 2, F.when(n.between(12, 19), _passes_luhn(digits)).otherwise(False))
        .when(kind == 3, n.between(9, 15))
        .otherwise(True)
    )


def _located(docs: DataFrame) -> DataFrame:
    """All matches with their start and end in characters: one row each."""
    text = F.col("text")
    arrays = [F.coalesce(_found(text, k, f), F.array()) for k, f in enumerate((*_FORMS, _IDENTIFIER, _GROUPS))]
    rows = (
        docs.where(text.rlike("[0-9@]"))
        .select("doc", "part", F.explode(F.concat(*arrays)).alias("m"))
        .select("doc", "part", "m.*")
        .dropDuplicates(["doc", "part", "kind", "i"])
    )
    so_far = F.sum(F.col("gap") + F.length("value")).over(
        Window.partitionBy("doc", "part", "kind").orderBy("i")
    )
    return (
        rows.where(F.col("value") != "")
        .withColumn("end", so_far)
        .withColumn("start", F.col("end") - F.length("value"))
        .where(_valid(F.col("kind"), F.col("value")))
        .select("doc", "part", "kind", "start", "end", "value", "before", "after")
    )


def _pattern(row_before: Column, row_after: Column) -> Column:
    """Two words before and one after, in lower case, with digits alike."""
    before = F.regexp_extract(row_before, rf"({_WORD}+\s+{_WORD}*\s*)$", 1)
    after = F.regexp_extract(row_after, rf"^(\s*{_WORD}+)", 1)
    return F.regexp_replace(F.lower(F.concat(before, F.lit("…"), after)), "[0-9]+", "0")


def _discovered(found: DataFrame) -> DataFrame:
    """Identifiers outside the seeds that reliable patterns surround, with the kind of
    the seeds there."""
    is_seed = F.col("kind") < len(KINDS)
    lead = F.length(F.regexp_extract("value", r"^([^A-Za-z0-9+]*)", 1))
    tail = F.length(F.regexp_extract("value", r"([^A-Za-z0-9]*)$", 1))
    base = found.where(is_seed).groupBy("doc", "part").agg(
        F.collect_list(F.struct("start", "end")).alias("taken")
    )
    others = (
        found.where(~is_seed)
        .withColumn("before", F.concat("before", F.substring("value", F.lit(1), lead)))
        .withColumn("after", F.concat(F.right("value", tail), "after"))
        .withColumn("start", F.col("start") + lead)
        .withColumn("end", F.col("end") - tail)
        .where(F.col("end") - F.col("start") >= 6)
        .join(base, ["doc", "part"], "left")
        .where(~F.coalesce(
            F.exists("taken", lambda t: (t["start"] < F.col("end")) & (t["end"] > F.col("start"))),
            F.lit(False),
        ))
        .drop("taken")
    )
    pattern = _pattern(F.col("before"), F.col("after"))
    edges = (
        found.where(is_seed).unionByName(others)
        .select("doc", "part", "start", "end", "kind", F.xxhash64("value").alias("item"), pattern.alias("pattern"))
        .where(F.length("pattern") > 3)
        .checkpoint()
    )
    pairs = edges.groupBy("pattern", "item").agg(F.min("kind").alias("kind"))
    # A kind's share of a pattern's identifiers; patterns without enough seeds can't grow.
    seeded = pairs.where(F.col("kind") < len(KINDS)).groupBy("pattern").agg(
        F.mode("kind", True).alias("as_kind"), F.count("*").alias("seeds")
    ).where(F.col("seeds") >= MIN_SEEDS)
    graph = pairs.join(seeded, "pattern").checkpoint()
    score = F.when(F.col("kind") == F.col("as_kind"), 1.0).otherwise(0.0)
    scored = graph.withColumn("score", score)
    for _ in range(TURNS):
        trust = scored.groupBy("pattern").agg(F.avg("score").alias("trust"))
        known = scored.drop("score").join(trust, "pattern")
        likely = known.groupBy("item").agg(F.avg("trust").alias("likely"))
        scored = known.join(likely, "item").withColumn("score", F.greatest(score, F.col("likely"))).drop("likely", "trust")
    good = scored.groupBy("pattern", "as_kind").agg(F.avg("score").alias("trust")).where(F.col("trust") >= RELIABLE)
    # A word can be found by itself and in a run: the longer one stays.
    reached = F.max("end").over(
        Window.partitionBy("doc", "part").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        edges.where(F.col("kind") >= len(KINDS)).join(good, "pattern")
        .select("doc", "part", F.col("as_kind").alias("kind"), "start", "end")
        .distinct()
        .withColumn("reached", F.coalesce(reached, F.lit(-1)))
        .where(F.col("reached") < F.col("end"))
        .drop("reached")
    )


def find_spans(keyed: DataFrame) -> DataFrame:
    """Personal data in documents in the form of `repeats.keyed`: doc, part, kind (an
    index of KINDS), start, end (characters, end exclusive) and base (by its form)."""
    checkpoint_root(keyed.sparkSession)
    found = _located(keyed).checkpoint()
    base = found.where(F.col("kind") < len(KINDS)).select("doc", "part", "kind", "start", "end", F.lit(True).alias("base"))
    return base.unionByName(_discovered(found).withColumn("base", F.lit(False)))


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(
        F.array_sort(spans), lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])
    ))


def list_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and places of personal data for every document.

    Returns a row per input row: the id, n_email, n_ip, n_card and n_phone (those found by
    form), base_spans and spans, lists of kind:start:end by start and then kind. Documents
    without any, null texts included, get zeros and empty lists.
    """
    keyed = repeats.keyed(docs, id_col, text_col)
    span = F.struct("start", "kind", "end")
    per_doc = find_spans(keyed).groupBy("doc", "part").agg(
        *(F.count_if(F.col("base") & (F.col("kind") == k)).alias(f"n_{name}") for k, name in enumerate(KINDS)),
        F.collect_list(F.when(F.col("base"), span)).alias("base_spans"),
        F.collect_list(span).alias("spans"),
    )
    return keyed.select("doc", "part").join(per_doc, ["doc", "part"], "left").select(
        F.when(F.col("doc") != repeats.NO_ID, F.col("doc")).alias(id_col),
        *(F.coalesce(f"n_{name}", F.lit(0)).alias(f"n_{name}") for name in KINDS),
        F.coalesce(_listed(F.col("base_spans")), F.lit("")).alias("base_spans"),
        F.coalesce(_listed(F.col("spans")), F.lit("")).alias("spans"),
    )


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same rows and columns, with each piece of personal data replaced by its kind,
    as in <email>. Where pieces overlap, the later one covers what the earlier left."""
    keys = repeats.keyed(docs, id_col, text_col).columns[:2]
    text = F.coalesce(F.col(text_col), F.lit(""))
    doc, part, found = (repeats.unused_name(docs, name) for name in ("_doc", "_part", "_spans"))
    tagged = docs.withColumns({
        doc: F.coalesce(F.col(id_col).cast("long"), F.lit(repeats.NO_ID)), part: F.hash(text),
    })
    reached = F.max("end").over(
        Window.partitionBy(*keys).orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        find_spans(repeats.keyed(docs, id_col, text_col))
        .withColumn("from", F.greatest("start", F.coalesce(reached, F.lit(0))))
        .where(F.col("from") < F.col("end"))
        .groupBy(F.col("doc").alias(doc), F.col("part").alias(part))
        .agg(F.array_sort(F.collect_list(F.struct("from", "end", "kind"))).alias(found))
    )
    kinds = F.array(*(F.lit(f"<{name}>") for name in KINDS))
    value, all_spans = F.col(text_col), F.col(found)

    def piece(s: Column, i: Column) -> Column:
        last = F.when(i == 0, 0).otherwise(F.get(all_spans, i - 1)["end"]).cast("int")
        return F.concat(F.substring(value, last + 1, s["from"].cast("int") - last), F.get(kinds, s["kind"]))

    rest = F.substring(value, F.element_at(all_spans, -1)["end"].cast("int") + 1, F.length(value))
    masked = F.concat(F.concat_ws("", F.transform(all_spans, piece)), rest)
    return (
        tagged.join(spans, [doc, part], "left")
        .withColumn(text_col, F.when(all_spans.isNotNull(), masked).otherwise(value))
        .select(*docs.columns)
    )


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of each document, with a digest of what was found by form."""
    found = list_personal_data(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", *(f"n_{name}" for name in KINDS), F.sha2("base_spans", 256).alias("base_sha256"), "spans"
    )
