"""Personal data: rule spans plus candidates that boosted trees accept.

Everything runs as DataFrame functions. Patterns take possessive runs and
look-behinds, so long runs of one character stay linear. A look-behind is slow
where it is tried at every character, so patterns test a rarer character first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.llm.common import materialise, row_key, text_of

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# High-recall proposals: unbroken runs of eight or more characters with a digit, and any of 14 or more. Each is found with the blank before it.
CANDIDATE = r"\s(?=\S{8})(?:\S{14,}+|(?=\S*[0-9])\S++)"
# Digit groups of one line with blanks and marks between them. Any stretch of whole groups may be a number of its own.
NUMBERS = r"[+(]{0,2}+[0-9][\h()./0-9-]*[0-9]"
GROUP = r"[^0-9]*+[0-9]++"
DIGITS = (7, 19)  # from a short phone number to the longest card number
# A value assigned to the name of a credential. It only labels proposals to learn from.
CREDENTIAL = r"(?i)(?=[apst])(?:token|secret|passw(?:or)?d|api[_-]?key)[\"']?[ \t]{0,3}[=:][ \t]{0,3}\S{8,}+"
SPAN = "array<struct<start:int,end:int,value:string>>"
FEATURES = ["n_chars", "n_digits", "n_letters", "n_marks", "digit_share", "n_groups", "inner_mark", "card_sum", "plus"]
FEATURES += ["joined_before", "word_before", "joined_after", "word_after"]
FOLDS = 3  # parts of the proposals, each scored by trees that learnt from the others
CHUNK = 128  # matches whose places are added up at a time
BLOCK = 1024  # characters of the blocks in which the characters beside a proposal are looked up


def _spans(text: Column, pattern: str) -> Column:
    """Matches with start and end in code points: text between matches, then each match.

    Places add up within chunks of matches, then over the chunks, since
    an array is copied whenever it grows. Texts without a match are not split.
    """
    found = F.filter(F.array(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))), lambda hits: F.size(hits) > 0)

    def paired(hits: Column) -> Column:
        # The text after the last match has no match beside it.
        return F.zip_with(F.split(text, pattern, -1), hits, lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))

    def first(at: Column, kind: str) -> Column:
        return F.struct(at.alias("at"), F.array().cast(kind).alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def placed(pairs: Column) -> Column:
        def add_chunk(state: Column, at: Column) -> Column:
            chunk = F.array(F.aggregate(F.slice(pairs, at, F.lit(CHUNK)), first(state["at"], SPAN), step))
            return F.aggregate(chunk, state, lambda s, c: F.struct(c["at"].alias("at"), F.concat(s["spans"], F.array(c["spans"])).alias("spans")))

        starts = F.sequence(F.lit(1), F.size(pairs), F.lit(CHUNK))
        return F.flatten(F.aggregate(starts, first(F.lit(0), f"array<{SPAN}>"), add_chunk, lambda s: s["spans"]))

    # One-element arrays bind a value to a name, so that it is computed once.
    return F.filter(F.flatten(F.transform(F.transform(found, paired), placed)), lambda s: s["value"].isNotNull())


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check sum of the digits is a multiple of ten."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: p.rlike("^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _rule(text: Column, kind: str) -> Column:
    if kind == "email":  # most texts have no @, which is told much faster than by the pattern
        text = F.when(text.contains("@"), text).otherwise("")
    return F.filter(_spans(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))


def _runs(text: Column) -> Column:
    """The unbroken runs to propose. A blank before the text lets its first run have one too."""
    found = _spans(F.concat(F.lit(" "), text), CANDIDATE)
    # The added blank moves every place by one: a run starts in the text where its blank starts here.
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), (s["end"] - 1).alias("end"), F.substring(s["value"], 2, 2**31 - 1).alias("value")))


def _groups(text: Column) -> Column:
    """For each line's run of spaced digit groups, its groups with the marks before them."""
    runs = F.filter(_spans(text, NUMBERS), lambda r: r["value"].rlike(r"\h") & (F.length(_digits(r["value"])) >= DIGITS[0]))

    def placed(run: Column) -> Column:
        moved = lambda g: F.struct((run["start"] + g["start"]).alias("start"), (run["start"] + g["end"]).alias("end"), g["value"].alias("value"))
        return F.transform(_spans(run["value"], GROUP), moved)

    return F.transform(runs, placed)


def _stretches(groups: Column) -> Column:
    """All stretches of whole groups that hold a blank and as many digits as DIGITS allows. They overlap."""

    def span(first: Column, last: Column, place: Column) -> Column:
        marked = F.array_join(F.transform(F.slice(groups, first + 1, place + 1), lambda g: g["value"]), "")
        value = F.regexp_extract(marked, r"[+(]{0,2}+[0-9].*", 0)
        return F.struct((last["end"] - F.length(value)).alias("start"), last["end"].alias("end"), value.alias("value"))

    each = F.transform(groups, lambda _, i: F.transform(F.slice(groups, i + 1, F.lit(DIGITS[1])), lambda last, k: span(i, last, k)))
    return F.filter(F.flatten(each), lambda s: s["value"].rlike(r"\h") & F.length(_digits(s["value"])).between(*DIGITS))


def _beside(spans: Column, blocks: Column) -> Column:
    """The spans with the characters right before and after each. Blocks keep this linear in long texts."""

    def at(place: Column) -> Column:
        return F.coalesce(F.substring(F.get(blocks, F.floor(place / BLOCK).cast("int")), place % BLOCK + 1, F.lit(1)), F.lit(""))

    def add(s: Column) -> Column:
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), at(s["start"] - 1).alias("before"), at(s["end"]).alias("after"))

    return F.transform(spans, add)


def rule_spans(docs: DataFrame) -> DataFrame:
    """``_row``, doc_id, one span array per kind, credentials and the proposals for the trees."""
    text = docs.select(row_key().alias("_row"), "doc_id", text_of().alias("text"))
    found = [_rule(F.col("text"), kind).alias(kind) for kind in KINDS]
    further = [_spans(F.col("text"), CREDENTIAL).alias("named"), _runs(F.col("text")).alias("proposed"), _groups(F.col("text")).alias("groups")]
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)).alias("blocks")
    proposed = F.concat("proposed", F.flatten(F.transform("groups", _stretches)))
    return text.select("_row", "doc_id", *found, *further, blocks).select(
        "_row", "doc_id", *KINDS, "named", _beside(proposed, F.col("blocks")).alias("proposed")
    )


def _judged(spans: DataFrame) -> DataFrame:
    """One row per proposal: whether it meets a rule span (``ruled``), and its ``label`` to learn from.

    Spans stand in one row each, in order, so that running extremes tell what
    a proposal meets, however many spans its text has.
    """
    role = lambda column, name: F.transform(column, lambda s: F.struct(F.lit(name).alias("role"), s["start"].alias("start"), s["end"].alias("end")))
    others = F.concat(role(F.concat(*KINDS), "rule"), role("named", "name"))
    blank = lambda s: F.struct(s["role"], s["start"], s["end"], *[F.lit("").alias(c) for c in ("value", "before", "after")])
    proposal = lambda s: F.struct(F.lit("proposal").alias("role"), *[s[c].alias(c) for c in ("start", "end", "value", "before", "after")])
    rows = spans.select("_row", F.inline(F.concat(F.transform(others, blank), F.transform("proposed", proposal))))
    up_to, onward = Window.partitionBy("_row").orderBy("start"), Window.partitionBy("_row").orderBy(F.desc("start"))
    same = Window.partitionBy("_row", "start", "end")

    def of(name: str, column: str) -> Column:
        return F.when(F.col("role") == name, F.col(column))

    def meets(name: str) -> Column:
        before, after = F.max(of(name, "end")).over(up_to) > F.col("start"), F.min(of(name, "start")).over(onward) < F.col("end")
        return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

    holds = F.coalesce(F.min(of("rule", "end")).over(onward) <= F.col("end"), F.lit(False))
    equals = F.max(F.col("role") == "rule").over(same)
    whole = F.when(F.col("value").rlike(r"\h"), equals).otherwise(holds)
    met = rows.withColumns({"ruled": meets("rule"), "label": (whole | meets("name")).cast("double")})
    return met.where("role = 'proposal'").drop("role").distinct()


def _features(candidates: DataFrame) -> DataFrame:
    value = F.col("value")
    count = lambda pattern: F.length(F.regexp_replace(value, pattern, "")).cast("double")
    rows = candidates.select(
        "*",
        F.length(value).cast("double").alias("n_chars"),
        count("[^0-9]").alias("n_digits"),
        count("[^A-Za-z]").alias("n_letters"),
        count("[A-Za-z0-9]").alias("n_marks"),
        F.size(F.split(value, "[0-9]+")).cast("double").alias("n_groups"),
        F.col("value").rlike("[=:@]").cast("double").alias("inner_mark"),
        _valid("card", value).cast("double").alias("card_sum"),
        value.startswith("+").cast("double").alias("plus"),
        *[F.col(side).rlike(r"\S").cast("double").alias(f"joined_{side}") for side in ("before", "after")],
        *[F.col(side).rlike(r"[\p{L}\p{N}]").cast("double").alias(f"word_{side}") for side in ("before", "after")],
    ).withColumn("digit_share", F.col("n_digits") / F.col("n_chars"))
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def _best(accepted: DataFrame) -> DataFrame:
    """``_row`` and ``extra``: of accepted spans that overlap, the one with the highest score, then the longest."""
    order = Window.partitionBy("_row").orderBy("start", "end")
    apart = F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)) <= F.col("start"), F.lit(True))
    met = accepted.withColumn("apart", apart.cast("int")).withColumn("cluster", F.sum("apart").over(order))
    ranked = F.sort_array(F.collect_set(F.struct("score", (F.col("end") - F.col("start")).alias("n"), "start", "end", "value")), asc=False)

    def add(kept: Column, s: Column) -> Column:
        span = F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"))
        taken = F.exists(kept, lambda k: (k["start"] < s["end"]) & (k["end"] > s["start"]))
        return F.when(taken, kept).otherwise(F.concat(kept, F.array(span)))

    kept = met.groupBy("_row", "cluster").agg(ranked.alias("ranked")).select("_row", F.aggregate("ranked", F.array().cast(SPAN), add).alias("kept"))
    return kept.groupBy("_row").agg(F.sort_array(F.flatten(F.collect_list("kept"))).alias("extra"))


def _score() -> Column:
    return F.round(vector_to_array("probability")[1], 2).alias("score")


def _learn(each: DataFrame, precision: float) -> tuple[GBTClassificationModel, float] | None:
    """Trees taught by all proposals, and the lowest score from which ``precision`` of them are labelled 1.

    Trees see nothing but the features, so equal proposals are one row with a
    weight. For the threshold each proposal is scored by trees that learnt
    from the other folds. None without both labels or such a threshold.
    """
    fold = F.pmod(F.xxhash64("value"), F.lit(FOLDS)).alias("fold")
    forms = each.groupBy("features", "label", fold).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    forms = materialise(forms, "proposal-forms")
    folds = [r["fold"] for r in forms.select("fold").distinct().collect()]
    if len(folds) < 2 or forms.select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(maxIter=8, maxDepth=3, seed=5, weightCol="weight")
    tested = [trees.fit(forms.where(F.col("fold") != i)).transform(forms.where(F.col("fold") == i)).select(_score(), "label", "weight") for i in sorted(folds)]
    scores = reduce(DataFrame.unionAll, tested).groupBy("score").agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n"))
    threshold, right, seen = None, 0.0, 0.0
    for row in sorted(scores.collect(), key=lambda r: -r["score"]):  # at most 101 scores
        right, seen = right + row["right"], seen + row["n"]
        if right >= precision * seen:
            threshold = row["score"]
    return None if threshold is None else (trees.fit(forms), threshold)


def find_personal_data(docs: DataFrame, precision: float = 0.95) -> DataFrame:
    """doc_id, the four rule arrays and ``extra``: further spans, kind "secret".

    Proposals are unbroken runs and stretches of spaced digit groups, which
    may overlap. The trees learn from all of them: those that
    hold a whole rule span, and nothing else if spaced, or meet a value
    assigned to a credential's name, against the others. Of accepted proposals
    that overlap, the best one is added.
    They see the proposal's form and whether text adjoins it, but no names, so
    they also find such values without a name. The threshold is the lowest at which ``precision`` of
    all proposals are of the first kind; without such a threshold, or without
    both classes, nothing is added. NULL text is empty.
    """
    spans = materialise(rule_spans(docs), "rule-spans")
    each = materialise(_features(_judged(spans)), "candidates")
    learnt = _learn(each, precision)
    if learnt is None:
        return spans.withColumn("extra", F.array().cast(SPAN)).drop("_row", "named", "proposed")
    model, threshold = learnt
    extra = _best(model.transform(each.where("not ruled")).withColumn("score", _score()).where(F.col("score") >= threshold))
    joined = spans.join(materialise(extra, "accepted-candidates"), "_row", "left").drop("_row", "named", "proposed")
    return joined.withColumn("extra", F.coalesce("extra", F.array().cast(SPAN)))


def span_report(found: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the rule spans and the list of all spans."""
    order = {k: i for i, k in enumerate([*KINDS, "extra"])}

    def tagged(kind: str) -> Column:
        name = F.lit("secret" if kind == "extra" else kind)
        said = lambda s: F.concat_ws(":", name, s["start"].cast("string"), s["end"].cast("string")).alias("said")
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(order[kind]).alias("kind"), said(s)))

    def listed(kinds: tuple[str, ...]) -> Column:
        return F.array_join(F.transform(F.array_sort(F.concat(*map(tagged, kinds))), lambda s: s["said"]), ",")

    return found.select(
        "doc_id",
        *[F.size(k).cast("bigint").alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(KINDS), 256).alias("base_sha256"),
        listed((*KINDS, "extra")).alias("spans"),
    )
