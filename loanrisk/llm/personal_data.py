"""Find and mask personal data with column expressions only.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. Wider patterns propose more candidates, which may overlap. Boosted
trees, trained on which candidates their normal form, issuer or context speaks
for, score each one, and a calibrated threshold per kind selects those to mask
as well. The trees run as a column expression, so a document is read
once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm import texts

KINDS = ("email", "ip", "card", "phone")
#: A match starts where a run starts or right after another match, so that long runs are read once.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WIDE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}+(?:(?:\.| \. | dot | ?(?:\(dot\)|\[dot\]) ?)[A-Za-z0-9-]{1,63}+)++",
    "ip": r"(?<![0-9])[0-9]{1,3}+(?:[.,:][0-9]{1,3}+){3}",
    "card": r"(?<![0-9])[0-9](?:[ .-]?[0-9]){11,18}+",
    "phone": r"(?<![0-9])[(]?[0-9](?:[ ().-]{0,2}[0-9]){7,14}+",
}
SPAN = "struct<start:int,end:int,value:string>"
CONTEXT = 24
#: Words before a candidate that speak for its kind.
CUES = {
    "email": "mail|contact|write|addr", "ip": r"\bip\b|host|server|addr", "card": "card|visa|amex|payment",
    "phone": r"phone|\btel|\bcall|\bfax|mobile",
}
#: Prefixes and lengths that card issuers use.
ISSUED = r"^(?:4(?:[0-9]{12}|[0-9]{15}|[0-9]{18})|5[1-5][0-9]{14}|2[2-7][0-9]{14}|3[47][0-9]{13}|3[068][0-9]{12}|35[0-9]{14}|6[0-9]{15})$"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes(kind: str, value: Column) -> Column:
    """What a strict match has to meet besides its pattern."""
    n = F.length(_digits(value))
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return n.between(16, 19) & F.call_function("luhn_check", _digits(value))
    return n.between(8, 15) if kind == "phone" else F.lit(True)


def _possible(kind: str, text: Column) -> Column:
    return text.rlike(r"@|\(at\)|\[at\]") if kind == "email" else text.rlike("[0-9]")


def _matches(kind: str, pattern: str, text: Column) -> Column:
    """The matches of a pattern and the texts before each of them."""
    found = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("gaps"))
    return F.when(_possible(kind, text), found)


def _spans(matches: Column, keep: Callable[[Column], Column]) -> Column:
    """Places of the matches in code points, in order, without those that ``keep`` refuses."""
    pairs = F.zip_with(matches["values"], matches["gaps"], lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap")))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        span = F.array(F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value")))
        return F.struct(end.alias("at"), F.when(keep(pair["value"]), F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(F.filter(pairs, lambda p: p["value"].isNotNull()), nothing, step, lambda state: state["spans"])
    return F.coalesce(found, F.array().cast(f"array<{SPAN}>"))


def _before(span: Column, text: Column) -> Column:
    return F.lower(F.substring(text, F.greatest(span["start"] - CONTEXT, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT))))


def _evident(kind: str, span: Column, text: Column) -> Column:
    """Whether a candidate is personal data by its normal form and context, however it is written."""
    value, before = span["value"], _before(span, text)
    if kind == "email":
        plain = F.regexp_replace(F.regexp_replace(value, r" ?(?:\(at\)|\[at\]) ?", "@"), r" \. | dot | ?(?:\(dot\)|\[dot\]) ?", ".")
        return plain.rlike(r"^[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}$")
    whole = ~F.substring(text, span["end"] + 1, 1).rlike("[\\p{L}0-9]") & ~before.rlike("[\\p{L}0-9]$")
    if kind == "ip":
        return whole & _passes(kind, F.translate(value, ",:", "..")) & (value.rlike(r"^[0-9.]+$") | before.rlike(CUES[kind]))
    if kind == "card":
        return whole & _digits(value).rlike(ISSUED) & F.call_function("luhn_check", _digits(value))
    return whole & _passes(kind, value) & (before.rlike(r"\+[(]?$") | before.rlike(CUES[kind]))


def _features(kind: str, span: Column, text: Column) -> Column:
    """Format and context of a candidate; what its label combines is not among them as a whole."""
    value = span["value"]
    runs = F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0))
    before = _before(span, text)
    after = F.substring(text, span["end"] + 1, 1)
    found = (
        F.lit(KINDS.index(kind)), F.length(value), F.length(_digits(value)), F.size(runs),
        F.coalesce(F.array_max(F.transform(runs, F.length)), F.lit(0)), F.length(F.regexp_replace(value, "[^A-Za-z]", "")),
        before.rlike("[\\p{L}0-9]$"), after.rlike("[\\p{L}0-9]"), before.rlike(CUES[kind]),
        before.rlike("[=\"'#/:]\\s?$"), value.rlike("^[+(]"),
        F.length(F.regexp_replace(value, "[^.@]", "")), F.coalesce(F.call_function("luhn_check", _digits(value)), F.lit(False)),
    )
    return F.array(*(x.cast("double") for x in found))


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def _with_spans(docs: DataFrame, text: str) -> DataFrame:
    """Add ``strict`` and ``wide``, structs of the spans of each kind."""
    content = F.coalesce(F.col(text), F.lit(""))
    sets = {"strict": STRICT, "wide": WIDE}
    docs = docs.withColumns({name: F.struct(*(_matches(k, p[k], content).alias(k) for k in KINDS)) for name, p in sets.items()})
    return docs.withColumns({
        "strict": F.struct(*(_spans(F.col(f"strict.{k}"), partial(_passes, k)).alias(k) for k in KINDS)),
        "wide": F.struct(*(_spans(F.col(f"wide.{k}"), lambda value: F.lit(True)).alias(k) for k in KINDS)),
    })


def _tree(node, features: Column) -> Column:
    """A regression tree as a column expression."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(node.prediction())
    split = node.split()
    goes_left = features[split.featureIndex()] <= split.threshold()
    return F.when(goes_left, _tree(node.leftChild(), features)).otherwise(_tree(node.rightChild(), features))


class Selector:
    """Boosted trees with the margin from which a candidate of each kind is personal data."""

    def __init__(self, model, least: dict[str, float]):
        self.trees = [(weight, tree._call_java("rootNode")) for weight, tree in zip(model.treeWeights, model.trees)]
        self.least = least

    def margin(self, features: Column) -> Column:
        return sum((weight * _tree(root, features) for weight, root in self.trees), F.lit(0.0))


def train_selector(docs: DataFrame, text: str = "text", precision: float = 0.95, seed: int = 42) -> Selector | None:
    """Fit the trees on the candidates of all documents; None if they do not hold both outcomes.

    A candidate counts as personal data if its normal form and context say so, whether or not a strict pattern finds it.
    The threshold of a kind is lowered, on the other half of its candidates, as long as ``precision`` of those that each
    step lets in are; the many plain ones above cannot make up for wrong ones below.
    """
    found = _with_spans(docs.select(F.col(text).alias("text")), "text")

    def labelled(kind: str) -> Column:
        return F.transform(F.col(f"wide.{kind}"), lambda s: F.struct(
            F.lit(kind).alias("kind"), _features(kind, s, F.col("text")).alias("features"),
            _evident(kind, s, F.col("text")).cast("double").alias("label"), (F.xxhash64("text", s["start"]) % 2 == 0).alias("fit"),
        ))

    rows = texts.stored(found.select(F.explode(F.concat(*map(labelled, KINDS))).alias("c")).select("c.*"), "candidates")
    if rows.where("fit").agg(F.count_distinct("label")).first()[0] < 2:
        return None
    trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=8, maxDepth=3, stepSize=0.3, seed=seed)
    model = Selector(trees.fit(rows.where("fit").select(array_to_vector("features").alias("vector"), "label")), {})
    scored = rows.where("not fit").groupBy("kind", F.round(model.margin(F.col("features")), 6).alias("margin"))
    good, n = dict.fromkeys(KINDS, 0.0), dict.fromkeys(KINDS, 0)
    for row in scored.agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy(F.desc("margin")).collect():
        good[row.kind] += row.good
        n[row.kind] += row.n
        if good[row.kind] >= precision * n[row.kind]:
            model.least[row.kind] = row.margin - 1e-6  # margins are grouped by rounded value
            good[row.kind], n[row.kind] = 0.0, 0
    return model


def find_personal_data(docs: DataFrame, selector: Selector | None, text: str = "text") -> DataFrame:
    """Add ``base`` and ``spans`` (replacing columns of these names): arrays of (rank, start, end, kind) in order.

    ``base`` holds the strict spans of all kinds, ``spans`` these and the selected candidates that overlap none of
    them. Null and empty texts have none.
    """
    found = _with_spans(docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text")), "text")

    def named(kind: str, spans: Column) -> Column:
        rank = KINDS.index(kind)
        return F.transform(spans, lambda s: F.struct(F.lit(rank).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    found = found.withColumn("base", F.concat(*(named(k, F.col(f"strict.{k}")) for k in KINDS)))
    spans = F.col("base")
    if selector is not None:
        def picked(kind: str, least: float) -> Column:
            margin = lambda s: selector.margin(_features(kind, s, F.col("text")))
            return named(kind, F.filter(F.col(f"wide.{kind}"), lambda s: ~_overlaps(s, F.col("base")) & (margin(s) >= least)))

        spans = F.array_sort(F.concat(spans, *(picked(k, least) for k, least in selector.least.items())))
    kept = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in ("base", "spans")]
    return found.withColumn("spans", spans).select(*kept, "base", "spans")


def mask_personal_data(docs: DataFrame, text: str = "text", selector: Selector | None = None) -> DataFrame:
    """Documents with every span of personal data replaced by its kind, like ``[EMAIL]``.

    Of overlapping spans the first one names the mask. Texts without spans stay as they are.
    """
    found = find_personal_data(docs, selector or train_selector(docs, text), text)
    content = F.col(text)
    by_place = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    nothing = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        new = F.concat(state["out"], F.substring(content, state["at"] + 1, span["start"] - state["at"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(span["start"] >= state["at"], new).otherwise(state["out"]).alias("out"))

    masked = F.aggregate(by_place, nothing, step, lambda state: F.concat(state["out"], F.substring(content, state["at"] + 1, F.length(content))))
    return found.withColumn(text, F.when(F.size("spans") > 0, masked).otherwise(content)).select(*docs.columns)


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = texts.read(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train_selector(docs))
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
