"""Finding and removing personal data, and the words that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by pattern and
checked by rule. Other words of a text can disclose them too: a name that occurs only where
one address does is as good as the address. How much a word reveals of an entity is their
pointwise mutual information over the corpus as a share of the entity's own information;
words beyond a threshold are removed as well. All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.llm.texts import likely_in, mark_likely, saved
from aerolog.sources.tables import read_table

# Each pattern starts at the first character of a run or where the last match ended, and never
# gives characters back; that finds the same matches as the plain pattern in linear time.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

KINDS = ("email", "ip", "card", "phone", "term")

# A word discloses an entity if it gives at least this share of the entity's information.
DISCLOSURE = 0.9

# Words that can disclose, in lower case: runs of letters, and numbers such as a card's last digits.
WORD = r"\p{L}{3,}|[0-9]{4,}"

SPAN = "struct<start: int, kind: int, end: int>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a card number's check digit is right: from the right, every second digit is
    doubled, and the sum of all digits is a multiple of 10."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place + 1, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 0, F.floor(digit * 2 / 10).cast("int") + digit * 2 % 10).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    length = F.length(_digits(match))
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.when(length.between(14, 19), _luhn(_digits(match))).otherwise(False)
    if kind == "phone":
        return length.between(10, 15)
    return F.lit(True)


def _spans_of(kind: str, pattern: str, needs: str, text: Column) -> Column:
    """Valid matches of one kind, as an array of ``SPAN``.

    The text between matches gives their places: a match starts after all earlier pieces
    and matches.
    """
    none = F.array().cast(f"array<{SPAN}>")
    matches = F.when(F.contains(text, F.lit(needs)), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    if kind == "card":
        matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda piece: F.length(piece))
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def add(done: Column, pair: Column) -> Column:
        begin = done["at"] + pair["gap"]
        end = begin + F.length(pair["match"])
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(_valid(kind, pair["match"]), F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    pairs = F.zip_with(matches, F.slice(gaps, 1, F.greatest(F.size(matches), F.lit(0))),
                       lambda match, gap: F.struct(match.alias("match"), gap.alias("gap")))
    # Only texts with a possible match are split.
    some = F.exists(matches, lambda match: _valid(kind, match))
    return F.when(some, F.aggregate(pairs, start, add)["spans"]).otherwise(none)


def base_spans(text: Column) -> Column:
    """Spans of the four patterns in ``text``, by start and then kind; none for null.

    Positions count code points, end exclusive. ``kind`` is an index in ``KINDS``.
    """
    whole = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(
        _spans_of("email", EMAIL, "@", whole), _spans_of("ip", IP, ".", whole),
        _spans_of("card", CARD, "", whole), _spans_of("phone", PHONE, "+", whole)))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _own_parts(entity: Column) -> Column:
    """Words that are part of an entity: names in an address, the last four digits of a number."""
    return F.concat(_words(entity), F.array(F.right(_digits(entity), F.lit(4))))


def _texts_with_entities(rows: DataFrame, text: str) -> DataFrame:
    """Each distinct text that holds entities: ``_row``, its ``entities``, distinct ``words``,
    and the ``least`` and ``most`` hash of three words in a row, in which copies agree."""
    entities = F.array_distinct(F.transform("_spans", lambda s: F.lower(F.substring(F.col(text), s["start"] + 1, s["end"] - s["start"]))))
    held = (rows.where(F.size("_spans") > 0).select("_row", entities.alias("entities"), _words(F.col(text)).alias("all"))
            .dropDuplicates(["_row"]))
    after = lambda k: F.slice("all", F.lit(k + 1), F.size("all"))
    threes = F.zip_with(F.zip_with("all", after(1), lambda a, b: F.xxhash64(a, b)), after(2), lambda a, b: F.xxhash64(a, b))
    return saved(held.select("_row", "entities", F.array_distinct("all").alias("words"), threes.alias("threes"))
                 .select("_row", "entities", "words", F.array_min("threes").alias("least"), F.array_max("threes").alias("most")),
                 "texts-with-entities")


def _texts_holding(rows: DataFrame, terms: DataFrame, text: str) -> DataFrame:
    """For each ``term`` of ``terms`` in how many distinct texts it stands (``everywhere``).

    Only repeated texts are brought together; words are counted where their text is.
    """
    repeated = rows.groupBy("_row").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    marked = mark_likely(rows.select("_row", text), repeated, "_row")
    once = marked.where("not _likely").union(marked.where("_likely").dropDuplicates(["_row"]))
    words = once.select(F.explode(F.array_distinct(_words(F.col(text)))).alias("term"))
    return (likely_in(words, terms, "term").groupBy("term").agg(F.count(F.lit(1)).alias("everywhere"))
            .join(terms.select("term").distinct(), "term"))


def _disclosing_terms(rows: DataFrame, text: str) -> DataFrame:
    """``_row`` and the words (``_terms``) that disclose an entity of that row's text.

    All counts are of distinct texts. Any word that only one text holds would disclose what
    else is in it, so one text is evidence only for words that are part of the entity. Other
    words must stand with it in two texts that are no copies of each other.
    """
    texts = _texts_with_entities(rows, text)
    holders = texts.select("_row", F.explode("entities").alias("entity"))
    differ = (F.min("least") < F.max("least")) & (F.min("most") < F.max("most"))
    entities = saved(texts.select(F.explode("entities").alias("entity"), "least", "most").groupBy("entity")
                     .agg(F.count(F.lit(1)).alias("holders"), differ.alias("again")), "entities")
    again = holders.join(entities.where("again"), "entity").groupBy("_row").agg(F.collect_list("entity").alias("again"))
    beside = (texts.join(again, "_row").select(F.explode("again").alias("entity"), "words", "least", "most")
              .select("entity", F.explode("words").alias("term"), "least", "most").groupBy("entity", "term")
              .agg(F.count(F.lit(1)).alias("together"), differ.alias("differ")).where("differ").drop("differ"))
    own = (texts.select(F.explode("entities").alias("entity"), "words")
           .select("entity", F.explode(F.array_intersect("words", _own_parts(F.col("entity")))).alias("term"))
           .groupBy("entity", "term").agg(F.count(F.lit(1)).alias("together")))
    pairs = saved(beside.union(own).distinct(), "entity-words")
    everywhere = _texts_holding(rows, pairs, text)
    total = rows.select("_row").distinct().count()
    known = F.log(F.greatest(F.lit(2.0), F.lit(float(total)) / F.col("holders")))
    reveals = 1 + F.log(F.col("together") / F.col("everywhere")) / known
    guilty = (pairs.join(everywhere, "term").join(entities, "entity").where(reveals >= DISCLOSURE)
              .groupBy("entity").agg(F.collect_set("term").alias("terms")))
    return saved(holders.join(guilty, "entity").groupBy("_row")
                 .agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("_terms")), "disclosing-terms")


def _term_spans(text: Column, terms: Column, known: Column) -> Column:
    """Places of whole words that are in ``terms``, but for those within ``known`` spans."""
    word = F.concat(F.lit(r"(?iu)(?:(?<!\p{L})(?=\p{L})|(?<![0-9])(?=[0-9]))(?:"), F.array_join(terms, "|"),
                    F.lit(r")(?:(?<=\p{L})(?!\p{L})|(?<=[0-9])(?![0-9]))"))
    return F.filter(_places(text, word), lambda term: ~F.exists(
        known, lambda span: (span["start"] <= term["start"]) & (term["end"] <= span["end"])))


def _places(text: Column, pattern: Column) -> Column:
    pairs = F.zip_with(F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1),
                       lambda match, gap: F.struct(F.length(match).alias("match"), F.length(gap).alias("gap")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(done: Column, pair: Column) -> Column:
        begin = done["at"] + pair["gap"]
        end = begin + pair["match"]
        span = F.struct(begin.alias("start"), F.lit(KINDS.index("term")).alias("kind"), end.alias("end"))
        return F.when(pair["match"].isNull(), done).otherwise(
            F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans")))
    return F.aggregate(pairs, start, add)["spans"]


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``base_spans`` and ``spans``, arrays of ``SPAN``.

    ``spans`` adds to the base ones every word that discloses an entity of its document.
    Null and empty texts have none; repeated rows stay repeated.
    """
    rows, spans = docs.withColumn("_row", F.xxhash64(F.col(text))), base_spans(F.col(text))
    terms = _disclosing_terms(rows.withColumn("_spans", spans), text)
    # Only texts that may have terms are shuffled.
    marked = mark_likely(rows, terms, "_row")
    without = marked.where("not _likely").withColumn("_terms", F.lit(None).cast("array<string>"))
    found = marked.where("_likely").join(terms, "_row", "left").unionByName(without).withColumn("_spans", spans)
    extra = F.when(F.col("_terms").isNotNull(), _term_spans(F.col(text), F.col("_terms"), F.col("_spans")))
    both = F.array_sort(F.concat("_spans", F.coalesce(extra, F.array().cast(f"array<{SPAN}>"))))
    return found.select(*[F.col(f"`{c}`") for c in docs.columns], F.col("_spans").alias("base_spans"), both.alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def cut(done: Column, span: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.when(span["start"] < done["at"], F.struct(
            F.greatest(done["at"], span["end"]).alias("at"), done["parts"].alias("parts"))).otherwise(
            F.struct(span["end"].alias("at"), F.concat(done["parts"], F.array(kept, F.element_at(names, span["kind"] + 1))).alias("parts")))

    done = F.aggregate(spans, start, cut, lambda a: F.concat(
        F.array_join(a["parts"], ""), F.substring(text, a["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("base_spans", lambda span: span["kind"])
    number = [(F.size("base_spans") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(4)]
    return found.select("doc_id", *number, F.sha2(spans_text(F.col("base_spans")).cast("binary"), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))
