"""Removing lines whose template recurs across documents.

Lines are parsed like log messages, by a tree of fixed depth: the number of
tokens, then the leading tokens, with tokens that hold a digit standing as a
variable field.  Lines of one leaf that agree in most positions share a template.
A template found in several documents stays in the first of them and is dropped
from the others.  A template needs constant words: lines of variable fields alone, and
short lines, match only if they are the same.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.llm.columns import set_aside
from workledger.session import cut_lineage
from workledger.sources.tables import read_table

# A token with a digit, tried only where a token starts.
VARIABLE_TOKEN = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
LEADING_TOKENS = 3
MIN_TOKENS = 3
# Shorter lines tell nothing; languages without spaces have long lines of one token.
MIN_CHARS = 8
FIELD = "<*>"
SIMILARITY = 0.8
# Places of lines fall into so many buckets, which bounds what is broadcast.
PLACE_BUCKETS = 1 << 20
# Lines with a common stretch that are matched at once.
GROUP_LINES = 1 << 11


def split_lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Every line of every document: ``doc_id``, ``line_no`` (from 0) and ``line``."""
    return docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(F.col(text), "\n")).alias("line_no", "line"))


def trimmed(line: str) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def has_tokens(line: str, least: int) -> Column:
    return trimmed(line).rlike(rf"^\S+(?:\s+\S+){{{least - 1}}}")


def line_tokens(line: str, min_tokens: int) -> Column:
    """The tokens of a line, variable fields masked; the line itself as the only token if
    it has fewer than ``min_tokens`` or no constant ones."""
    # Few lines hold digits, and looking for one is cheaper than looking for fields.
    masked = F.regexp_replace(trimmed(line), VARIABLE_TOKEN, FIELD)
    constant = masked.rlike(r"(?<!\S)(?!<\*>(?!\S))\S")
    whole = F.array(trimmed(line))
    fields = F.when(trimmed(line).rlike("[0-9]"), F.when(constant, F.split(masked, r"\s+")).otherwise(whole)).otherwise(F.split(trimmed(line), r"\s+"))
    return F.when(has_tokens(line, min_tokens), fields).otherwise(whole)


def may_differ(similarity: float, of: Column) -> Column:
    """In how many of so many positions a line may differ from its template."""
    return F.floor(of * F.lit(1 - similarity) + F.lit(1e-9)).cast("int")


def shared_stretches(forms: DataFrame, leading: int, similarity: float) -> DataFrame:
    """Put lines that may share a template into groups: ``stretch``, ``form``.

    The tokens after the leading ones are cut into one stretch more than there may
    be differences, so two lines that are similar enough have a stretch in common.
    """
    rest = F.greatest(F.size("tokens") - leading, F.lit(0))
    border = lambda k: (F.lit(leading + 1) + F.floor(rest * k / (F.col("most") + 1))).cast("int")
    stretches = F.transform(F.sequence(F.lit(0), F.col("most")), lambda k: F.xxhash64("leaf", k, F.slice("tokens", border(k), border(k + 1) - border(k))))
    return forms.withColumn("most", may_differ(similarity, F.size("tokens"))).where("most > 0").select(F.explode(stretches).alias("stretch"), "form")


def same_template(line: Column, template: Column, similarity: float) -> Column:
    """Whether two lines (``tokens`` and the number of ``constant`` ones) agree in enough positions."""
    differing = F.size(F.filter(F.zip_with(line["tokens"], template["tokens"], lambda a, b: a != b), lambda differs: differs))
    # A variable field that both have is no sign of a common template.
    return differing <= may_differ(similarity, F.least(line["constant"], template["constant"]))


def match_groups(groups: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Match the lines of each group (``stretch``, ``form``) at once: ``form``, ``template``.

    Near copies share many stretches; groups of the same lines are matched only once.
    """
    members = groups.groupBy("stretch").agg(F.array_sort(F.collect_list("form")).alias("members")).select("members").distinct()
    whole = members.select(F.xxhash64("members").alias("group"), F.explode("members").alias("form")).join(lines, "form").groupBy("group").agg(F.array_sort(F.collect_list("line")).alias("lines"))
    none = F.slice("lines", 1, 0)
    templates = F.aggregate("lines", none, lambda known, line: F.when(F.exists(known, lambda t: same_template(line, t, similarity)), known).otherwise(F.concat(known, F.array(line))))
    each = whole.select("lines", templates.alias("templates")).select(F.explode("lines").alias("line"), "templates")
    first = F.get(F.filter("templates", lambda t: (t["form"] < F.col("line.form")) & same_template(F.col("line"), t, similarity)), F.lit(0))
    return each.select("line.form", first["form"].alias("template")).where("template is not null")


def line_templates(forms: DataFrame, leading: int, similarity: float) -> DataFrame:
    """Match different lines of the same leaf: ``form`` and its ``template``, another form.

    ``forms`` has a row for each distinct line: ``leaf``, ``form`` and the hashes of its ``tokens``.  One line
    of each group with a common stretch is the template of those that agree with it in
    at least ``similarity`` of its constant positions.  The others of the group then choose a
    template among themselves, until none are left, so unrelated lines never stand
    between a line and its template.

    Groups of up to ``GROUP_LINES`` lines are matched at once.  Larger ones lose a template
    and its lines in each round, until they are small enough.
    """
    constant = F.size(F.filter("tokens", lambda token: token != F.hash(F.lit(FIELD))))
    lines = forms.select("form", F.struct("form", "tokens", constant.alias("constant")).alias("line"))
    theirs = lines.toDF("template", "other")
    groups = shared_stretches(forms, leading, similarity)
    small, found = [], []
    while True:
        heads = groups.groupBy("stretch").agg(F.min("form").alias("template"), F.count("*").alias("n")).where("n > 1")
        shared = cut_lineage(groups.join(heads, "stretch"))
        small.append(shared.where(F.col("n") <= GROUP_LINES).select("stretch", "form"))
        tried = shared.where((F.col("n") > GROUP_LINES) & (F.col("form") != F.col("template")))
        if tried.isEmpty():
            return reduce(DataFrame.union, [match_groups(reduce(DataFrame.union, small), lines, similarity), *found]).distinct()
        pairs = tried.select("form", "template").distinct().join(lines, "form").join(theirs, "template")
        found.append(cut_lineage(pairs.where(same_template(F.col("line"), F.col("other"), similarity)).select("form", "template")))
        groups = tried.join(found[-1], ["form", "template"], "left_anti").select("stretch", "form")


def recurring_lines(docs: DataFrame, leading: int = LEADING_TOKENS, min_tokens: int = MIN_TOKENS, similarity: float = SIMILARITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Lines to drop: ``doc_id`` and the array ``dropped`` of line numbers (from 0).

    A line is dropped if an earlier document (by id) holds a line of the same
    template.  Lines under ``min_tokens`` tokens must be the same, and those that also
    have fewer than ``MIN_CHARS`` characters are too short to tell.  Rows without an id
    neither drop lines nor cause it.
    """
    split = split_lines(docs, doc_id, text)
    telling = split.where((F.length(trimmed("line")) >= MIN_CHARS) | has_tokens("line", min_tokens))
    tokens = telling.select("doc_id", "line_no", line_tokens("line", min_tokens).alias("tokens"))
    leaf = F.xxhash64(F.size("tokens"), F.slice("tokens", 1, leading))
    lines = cut_lineage(tokens.select("doc_id", "line_no", leaf.alias("leaf"), F.xxhash64("tokens").alias("form")))
    place = F.xxhash64("doc_id", "line_no")
    forms = cut_lineage(lines.groupBy("leaf", "form").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.min(place).alias("place")))
    # Only leaves that hold different lines need their tokens, read again from one place each.
    mixed = forms.groupBy("leaf").agg(F.count("*").alias("n"), F.min("first").alias("first"), F.max("last").alias("last")).where("n > 1 and first <> last")
    varied = cut_lineage(forms.join(mixed.select("leaf"), "leaf", "left_semi"))
    bucket = lambda of: F.pmod(of, F.lit(PLACE_BUCKETS)).cast("int").alias("bucket")
    near = split.withColumn("place", place).withColumn("bucket", bucket(F.col("place"))).join(F.broadcast(varied.select(bucket(F.col("place"))).distinct()), "bucket", "left_semi")
    again = near.select("place", line_tokens("line", min_tokens).alias("tokens")).select("place", F.xxhash64("tokens").alias("form"), F.transform("tokens", lambda token: F.hash(token)).alias("tokens"))
    whole = cut_lineage(again.join(varied.select("leaf", "form", "place"), ["form", "place"]).dropDuplicates(["form"]).select("leaf", "form", "tokens"))
    matched = cut_lineage(line_templates(whole, leading, similarity))
    members = matched.union(matched.select("template", "template").distinct()).join(varied.select("form", "first"), "form")
    earliest = members.groupBy("template").agg(F.min("first").alias("kept_in"))
    earlier = members.select("form", "template").join(earliest, "template").groupBy("form").agg(F.min("kept_in").alias("kept_in"))
    repeated = forms.join(earlier, "form", "left").select("form", F.coalesce("kept_in", "first").alias("kept_in"), "last").where("last > kept_in").drop("last")
    return lines.select("doc_id", "line_no", "form").join(repeated, "form").where("doc_id > kept_in").groupBy("doc_id").agg(F.collect_set("line_no").alias("dropped"))


def drop_recurring_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **rules) -> DataFrame:
    """``docs`` with the recurring lines taken out of ``text``, and the array ``dropped``
    of their numbers (null where a document keeps all its lines).

    Every row stays; a document made of repeated lines alone is left with an
    empty text, and a null text stays null.  Other columns may have any name; an
    earlier ``dropped_lines`` is replaced.
    """
    docs, named = set_aside(docs.drop("dropped_lines"), doc_id, text)
    gone = recurring_lines(docs, doc_id=doc_id, text=text, **rules).select(F.col("doc_id").alias("_id"), F.col("dropped").alias("_dropped"))
    lines = F.split(F.col(text), "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_dropped"))
    shorter = F.array_join(F.transform(kept, lambda at: F.get(lines, at)), "\n")
    joined = docs.join(gone, F.col(doc_id) == F.col("_id"), "left")
    rest = F.when(F.col("_dropped").isNull(), F.col(text)).otherwise(shorter)
    return named(joined.select(*[rest.alias(c) if c == text else F.col(c) for c in docs.columns], "_dropped"), "dropped_lines")


def documents_without_recurring_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text without the lines that earlier documents hold, and how many went."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs).select("doc_id", "text", F.when(F.col("dropped_lines").isNull(), 0).otherwise(F.size("dropped_lines")).alias("n_dropped"))
