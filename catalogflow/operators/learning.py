"""Learned enrichments of the catalog with Spark ML: sector prediction, topics, tag suggestions."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, HashingTF, IndexToString, RegexTokenizer, StopWordsRemover
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.functions.text import clean_tag_pieces, na_to_null, word_set
from catalogflow.operators import similarity, topics
from catalogflow.session import ensure_checkpoint_dir

TOKEN_PATTERN = r"[^\p{L}\p{N}]+"


def text_of(table: DataFrame) -> DataFrame:
    """dataset_id with one text of its title, tags (as words) and description."""
    tags = F.array_join(F.coalesce(clean_tag_pieces(F.col("tags")), F.array()), " ")
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), tags, F.coalesce("description", F.lit("")))
    return table.select("dataset_id", "sector", text.alias("text"))


def _features(num_features: int) -> list:
    return [
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=TOKEN_PATTERN, toLowercase=True),
        StopWordsRemover(inputCol="tokens", outputCol="words"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
    ]


def train_sector_model(table: DataFrame, num_features: int = 1 << 14, smoothing: float = 5.0) -> PipelineModel:
    """Multinomial naive Bayes on term counts of title, tags and description, over rows with a sector.

    Strong smoothing keeps the model at the sector prior where the text
    carries no signal, so it never does worse than always guessing the most
    common sector on held-out rows.

    Training is one distributed aggregation of feature sums per sector, so it
    scales with the rows; the model holds one weight vector per sector.  The
    returned pipeline has the feature stages, the label indexer and the
    classifier, in that order.
    """
    labelled = text_of(table).where(na_to_null(F.col("sector")).isNotNull())
    stages = _features(num_features) + [
        StringIndexer(inputCol="sector", outputCol="label", handleInvalid="skip"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ]
    return Pipeline(stages=stages).fit(labelled)


def predict_sectors(model: PipelineModel, table: DataFrame) -> DataFrame:
    """Every row with sector, predicted_sector, confidence and filled_sector (blank ones filled).

    Prediction runs the feature stages and the classifier only, so rows with a
    blank or unseen sector are scored too, never dropped.
    """
    labels = model.stages[-2].labels
    scorer = PipelineModel(stages=[*model.stages[:-2], model.stages[-1]])
    scored = scorer.transform(text_of(table))
    named = IndexToString(inputCol="prediction", outputCol="predicted_sector", labels=labels).transform(scored)
    blank = na_to_null(F.col("sector")).isNull()
    return named.select(
        "dataset_id",
        "sector",
        "predicted_sector",
        F.array_max(vector_to_array("probability")).alias("confidence"),
        F.when(blank, F.col("predicted_sector")).otherwise(F.col("sector")).alias("filled_sector"),
    )


def description_topics(table: DataFrame, k: int = 8, max_iter: int = 50, seed: int = 7, top_terms: int = 5) -> DataFrame:
    """LDA topics of descriptions: dataset_id, topic (0..k-1), weight and the topic's top terms.

    All words take part, and every iteration reads all descriptions.  The model
    has one weight per topic and distinct word.  A description without words, or
    with stop words only, has no topic.
    """
    tokenizer, remover, _ = _features(1)
    texts = table.select("dataset_id", F.coalesce("description", F.lit("")).alias("text"))
    words = remover.transform(tokenizer.transform(texts))
    described = F.size("words") > 0
    if words.where(described).isEmpty():
        none = {"topic": "int", "weight": "double", "topic_terms": "array<string>"}
        return texts.select("dataset_id", *[F.lit(None).cast(kind).alias(name) for name, kind in none.items()])
    counter = CountVectorizer(inputCol="words", outputCol="features", vocabSize=2**31 - 1, minDF=1.0).fit(words)
    vectors = counter.transform(words)
    weights, prior = topics.learn(vectors.where(described), k, max_iter, seed)
    vocabulary = counter.vocabulary
    top = (-weights).argsort(axis=1, kind="stable")[:, :top_terms]
    terms = F.array(*[F.array(*[F.lit(vocabulary[i]) for i in row]) for row in top])
    return topics.label(vectors, weights, prior).withColumn("topic_terms", F.get(terms, F.col("topic")))


def _word_sets(rows: DataFrame, column: str) -> DataFrame:
    """dataset_id, column, words and set_key of every text of ``column`` that has a word.

    The key is a digest of the column's name and the sorted words, so word sets of
    different columns never share one, and long descriptions have short keys.
    """
    words = F.array_sort(word_set(F.col(column)))
    key = F.unhex(F.sha2(F.concat_ws("\u0001", F.lit(column), words), 256))
    return rows.where(F.col(column).rlike(r"[\p{L}\p{N}]")).select(
        "dataset_id", F.lit(column).alias("column"), words.alias("words"), key.alias("set_key")
    )


def _set_links(sets: DataFrame, threshold: float) -> DataFrame:
    """Both directions (set_key, other, w) of each pair of sets with Jaccard similarity of at least ``threshold``."""
    sim = similarity.similar_sets(sets, threshold)
    return sim.select(F.explode(F.array(
        F.struct(F.col("key_a").alias("set_key"), F.col("key_b").alias("other"), F.col("similarity").alias("w")),
        F.struct(F.col("key_b").alias("set_key"), F.col("key_a").alias("other"), F.col("similarity").alias("w")),
    )).alias("link")).select("link.*")


def _with_linked(per_set: DataFrame, links: DataFrame | None, by: list[str]) -> DataFrame:
    """The counts ``m`` of each set and of the sets linked to it: their sum ``n``, and ``weight`` with each weighing its link."""
    counts = per_set.select(*by, "m", F.col("m").cast("double").alias("wm"))
    if links is not None:
        linked = links.join(per_set.withColumnRenamed("set_key", "other"), "other")
        counts = counts.unionByName(linked.select(*by, "m", (F.col("w") * F.col("m")).alias("wm")))
    return counts.groupBy(*by).agg(F.sum("m").alias("n"), F.sum("wm").alias("weight"))


def suggest_tags(table: DataFrame, threshold: float = 0.8, min_score: float = 0.5,
                 description_threshold: float = 1.0) -> DataFrame:
    """Tags that similar datasets carry and this one lacks.

    Two datasets are title neighbours when their title word sets have Jaccard
    similarity >= ``threshold`` and description neighbours when their
    description word sets reach ``description_threshold`` (exact
    prefix-filtered joins over distinct word sets; empty sets have no
    neighbours).  By default description neighbours share their whole word
    set, which needs grouping only: descriptions are long and often drawn
    from a small vocabulary, where a lower threshold makes most pairs of
    descriptions candidates and the join approaches all pairs.  Each neighbour weighs its similarity, and one that is both
    counts in both.  A tag's score is the weight of the neighbours carrying it
    over the weight of all neighbours; tags of the dataset itself are never
    suggested, and tags scoring at least ``min_score`` are.  Rows without an
    id are ignored.  Columns: dataset_id, tag, score, title_neighbours,
    description_neighbours.

    Weights are summed per word set.  A score is the mean of the shares that a tag
    has among the neighbours in each of the dataset's sets, so a tag reaches
    ``min_score`` only where its share does in one of them.  Few tags of a set do,
    however many its members carry, and only those are handed to the members.
    """
    ensure_checkpoint_dir(table.sparkSession)
    rows = table.where(F.col("dataset_id").isNotNull())
    tag_rows = rows.select(
        "dataset_id", F.explode(F.array_distinct(clean_tag_pieces(F.col("tags")))).alias("tag")
    ).distinct()
    cuts = {"title": threshold, "description": description_threshold}
    sets = {column: _word_sets(rows, column) for column in cuts}
    members = sets["title"].unionByName(sets["description"]).select("dataset_id", "column", "set_key").distinct().checkpoint()
    links = None
    for column, cut in cuts.items():
        if cut < 1.0:  # only identical sets reach 1: grouping alone, no join
            found = _set_links(sets[column], cut)
            links = found if links is None else links.unionByName(found)
    links = links.checkpoint() if links is not None else None

    sizes = members.groupBy("set_key").agg(F.count(F.lit(1)).alias("m"))
    # a dataset is not its own neighbour
    around = _with_linked(sizes, links, ["set_key"]).select(
        "set_key", (F.col("n") - 1).alias("n"), (F.col("weight") - 1).alias("den")
    )
    carriers = members.join(tag_rows, "dataset_id").groupBy("set_key", "tag").agg(F.count(F.lit(1)).alias("m"))
    carried = _with_linked(carriers, links, ["set_key", "tag"]).select("set_key", "tag", F.col("weight").alias("num")).checkpoint()

    # the slack absorbs floating-point rounding at the boundary
    enough = F.col("num") >= F.col("den") * F.lit(min_score - 1e-9)
    frequent = carried.join(around.where(F.col("den") > 0), "set_key").where(enough).select("set_key", "tag")
    candidates = members.join(frequent, "set_key").select("dataset_id", "tag").distinct().join(
        tag_rows, ["dataset_id", "tag"], "left_anti"
    )
    evidence = candidates.join(members, "dataset_id").join(carried, ["set_key", "tag"]).groupBy("dataset_id", "tag").agg(
        F.sum("num").alias("num")
    )
    neighbours = {c: F.sum(F.when(F.col("column") == c, F.col("n")).otherwise(0)).alias(f"{c}_neighbours") for c in cuts}
    totals = members.join(around, "set_key").groupBy("dataset_id").agg(F.sum("den").alias("den"), *neighbours.values())
    return (
        evidence.join(totals.where(F.col("den") > 0), "dataset_id")
        .select("dataset_id", "tag", (F.col("num") / F.col("den")).alias("score"),
                "title_neighbours", "description_neighbours")
        .where(F.col("score") >= F.lit(min_score))
    )
