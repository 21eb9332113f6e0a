"""Personal data in whole texts, and terms that give a protected person or account away.

Addresses, numbers and cards are found by pattern. Then the corpus is asked what else reveals
them: words near a protected value are counted over all its different surroundings, and over the
whole corpus. A word reveals a value when seeing the word removes nearly all doubt about the
value (pointwise mutual information close to the value's own information). Such words become
spans too, wherever they stand. Only Spark's own functions touch the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm import spans
from quarry.session import cut_lineage

# Possessive repeats and look-behinds keep long runs of one character linear; they match the same.
_LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
#: Up to so many revealing words are looked up where the texts are; more are joined by word.
MOST_LISTED = 10_000


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the doubled-digit sum of a string of digits ends in 0."""
    start = F.struct(F.lit(0).alias("sum"), F.lit(False).alias("double"))

    def step(acc: Column, digit: Column) -> Column:
        value = digit.cast("int") * F.when(acc["double"], 2).otherwise(1)
        return F.struct((acc["sum"] + value - F.when(value > 9, 9).otherwise(0)).alias("sum"), (~acc["double"]).alias("double"))

    return F.aggregate(F.split(F.reverse(digits), ""), start, step, lambda acc: acc["sum"] % 10 == 0)


def personal_data(text: Column) -> Column:
    """Spans of e-mail addresses, IPv4 addresses, payment cards and international phone numbers."""
    size = lambda s: F.length(_digits(s["value"]))
    small = lambda part: F.length(F.regexp_replace(part, "^0+", "")) <= 3
    ip = F.filter(spans.find(text, IP, "ip", 1, hints=(".",)), lambda s: F.forall(
        F.split(s["value"], r"\."), lambda part: F.when(small(part), F.right(part, F.lit(3)).cast("int") <= 255).otherwise(False)))
    card = F.filter(spans.find(text, CARD, "card", 2), lambda s: F.when(size(s).between(16, 19), _luhn(_digits(s["value"]))).otherwise(False))
    phone = F.filter(spans.find(text, PHONE, "phone", 3, hints=("+",)), lambda s: size(s).between(8, 15))
    return F.concat(spans.find(text, EMAIL, "email", 0, hints=("@",)), ip, card, phone)


def _words(text: str) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def _surroundings(text: Column, found: Column, reach: int) -> Column:
    """For each span its value and the distinct words in ``reach`` characters on both sides."""
    def around(s: Column) -> Column:
        near = F.concat_ws(" ", F.substr(text, F.greatest(s["start"] - reach, F.lit(0)) + 1, F.least(s["start"], F.lit(reach))),
                           F.substr(text, s["end"] + 1, F.lit(reach)))
        # The first and last word may be cut.
        words = F.split(F.lower(near), r"[^\p{L}\p{N}]+")
        return F.struct(s["value"].alias("value"), F.array_distinct(F.filter(words, lambda w: F.length(w) > 2)).alias("words"))

    return F.transform(found, around)


def _apart(surroundings: Column) -> Column:
    """Of a few ``(mark, words)`` those from different texts that share less than half their words."""
    def step(kept: Column, s: Column) -> Column:
        alike = lambda o: (s["mark"] == o["mark"]) | (2 * F.size(F.array_intersect(s["words"], o["words"])) >= F.least(F.size(s["words"]), F.size(o["words"])))
        return F.when(F.exists(kept, alike), kept).otherwise(F.concat(kept, F.array(s)))

    return F.aggregate(surroundings, F.slice(surroundings, 1, 0), step)


def revealing_terms(near: DataFrame, docs: DataFrame, doubt: float = 0.1, contexts: int = 5, chance: float = 0.05) -> DataFrame:
    """``(term)``: words that give away a protected value.

    ``near(value, words, mark)`` holds the surroundings of all values in ``docs(text, mark)``; equal
    texts have equal marks and count once. With p the share of texts, a word reveals the value when
    -log p(value | word) is at most ``doubt`` times -log p(value).

    Copies of one text prove nothing, so a word must stand near the value in ``contexts`` different
    surroundings. For a value that has fewer, two or more suffice if they are no near copies and the
    word would hardly meet the value so often by accident: over all words tried, the expected number
    of such accidents is at most ``chance``. One surrounding alone can't tell a name from any rare word.
    """
    different = near.groupBy("value", "words").agg(F.min("mark").alias("mark"))
    sizes = different.groupBy("value").agg(F.count("*").alias("size")).where("size > 1")
    several = cut_lineage(different.join(sizes, "value"))
    often = (several.where(F.col("size") >= contexts).select("value", F.explode("words").alias("term"))
             .groupBy("value", "term").agg(F.count("*").alias("times")).where(F.col("times") >= contexts).withColumn("tried", F.lit(0)))
    seldom = several.where(F.col("size") < contexts).groupBy("value").agg(F.array_sort(F.collect_list(F.struct("mark", "words"))).alias("all"))
    seldom = cut_lineage(seldom.select("value", _apart(F.col("all")).alias("apart")).where("size(apart) > 1")
                         .select("value", F.size("apart").alias("size"), F.explode(F.flatten("apart.words")).alias("term"))
                         .groupBy("value", "size", "term").agg(F.count("*").alias("times")))
    # Each value has 2^size ways to pick the surroundings that hold the word.
    seldom = seldom.where("times > 1").select("value", "term", "times", (F.lit(float(seldom.count())) * F.pow(F.lit(2.0), "size")).alias("tried"))
    pairs = cut_lineage(often.union(seldom))
    if pairs.isEmpty():
        return pairs.select("term")
    total = docs.select("mark").distinct().count()
    value_in = near.join(pairs.select("value").distinct(), "value").select("value", "mark").distinct().groupBy("value").agg(F.count("*").alias("value_n"))
    both = (near.select("value", "mark", F.explode("words").alias("term")).join(pairs, ["value", "term"]).distinct()
            .groupBy("value", "term", "times", "tried").agg(F.count("*").alias("both")))
    words = docs.select("mark", F.explode(F.array_distinct(_words("text"))).alias("term"))
    frequency = words.join(pairs.select("term").distinct(), "term").distinct().groupBy("term").agg(F.count("*").alias("n"))
    left = -F.ln(F.least(F.col("both") / F.col("n"), F.lit(1.0)))
    accidents = F.col("tried") * F.pow(F.col("n") / total, "times")
    return (both.join(value_in, "value").join(frequency, "term")
            .where((left <= -doubt * F.ln(F.col("value_n") / total)) & (accidents <= chance)).select("term").distinct())


def _mark(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def find_personal_data(docs: DataFrame, reach: int = 60) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs(doc_id, text)``; a null text has no spans.

    Spans of revealing words have the kind ``term``; words inside other spans are not listed again.
    Rows that repeat a doc_id are judged each by its own text.
    """
    return _marked_spans(docs, reach).select("doc_id", "spans")


def without_personal_data(docs: DataFrame, reach: int = 60) -> DataFrame:
    """``docs`` with personal data and revealing words in ``text`` replaced by their kind in brackets; no row is dropped."""
    found = _marked_spans(docs, reach).where(F.size("spans") > 0).dropDuplicates(["doc_id", "mark"])
    same = docs["doc_id"].eqNullSafe(found["doc_id"]) & (_mark(docs["text"]) == found["mark"])
    clean = spans.replaced(docs["text"], found["spans"]).alias("text")
    return docs.join(found, same, "left").select(*[clean if c == "text" else docs[f"`{c}`"] for c in docs.columns])


def _marked_spans(docs: DataFrame, reach: int) -> DataFrame:
    """``(doc_id, mark, spans)`` for every row; ``mark`` tells texts apart."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("mark", _mark(F.col("text")))
    found = texts.withColumn("spans", personal_data(F.col("text")))
    found = cut_lineage(found.select("doc_id", "mark", "spans", _surroundings(F.col("text"), F.col("spans"), reach).alias("near")))
    terms = cut_lineage(revealing_terms(found.select("mark", F.explode("near").alias("s")).select("s.*", "mark"), texts))
    if terms.isEmpty():
        return found.select("doc_id", "mark", "spans")
    # Only texts that hold a term are searched for its places; these join the other spans of the row.
    rows = texts.select(F.col("doc_id").alias("id"), F.col("mark").alias("of"), "text")
    listed = [row["term"] for row in terms.take(MOST_LISTED + 1)]
    if len(listed) <= MOST_LISTED:
        held = rows.withColumn("terms", F.array_distinct(F.filter(_words("text"), lambda word: word.isin(listed)))).where(F.size("terms") > 0)
    else:
        by_text = (rows.select("of", F.explode(F.array_distinct(_words("text"))).alias("term")).join(terms, "term")
                   .groupBy("of").agg(F.collect_set("term").alias("terms")))
        held = rows.join(by_text, "of")
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    places = cut_lineage(held.select("id", "of", spans.find(F.col("text"), pattern, "term", 4).alias("places")).dropDuplicates(["id", "of"]))
    both = found.join(places, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("mark") == F.col("of")), "left")
    more = F.coalesce(spans.apart_from(F.col("places"), F.col("spans")), spans.none())
    return both.select("doc_id", "mark", F.concat("spans", more).alias("spans"))
