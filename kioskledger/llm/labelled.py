"""Sample a bounded set of labelled texts for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct

from kioskledger.llm.columns import RANDOM_BITS, seeded_random, text_or_empty
from kioskledger.llm.runtime import stored
from kioskledger.operators.partitioning import repartition_for_explode


def labelled_sample(
    docs: DataFrame, labels: DataFrame, per_class: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_class`` random documents per class, with their ``label`` and ``weight``.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Other label values and labels without a
    matching document are ignored, and conflicting labels resolve to 1. For duplicate ids, the
    first text in code point order is used. ``weight`` is the number of labelled documents that
    each sampled document represents.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        col("label").isin(0, 1)
    )
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    matched_labels = stored(
        deduped_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    class_sizes = dict(matched_labels.groupBy("label").count().collect())

    def sample_class(label: int) -> DataFrame:
        class_size = class_sizes.get(label, 1)
        random_key = seeded_random(seed, "doc_id")
        # Pre-filter, otherwise every partition would send its own top rows to the final merge.
        prefilter = random_key / 2.0**RANDOM_BITS < (2 * per_class + 100) / class_size
        sampled = (
            matched_labels.filter((col("label") == label) & prefilter)
            .orderBy(random_key)
            .limit(per_class)
        )
        return sampled.withColumn("weight", lit(max(1.0, class_size / per_class)))

    sampled_labels = broadcast(sample_class(0).union(sample_class(1)))
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    return texts.groupBy("doc_id", "label", "weight").agg(F.min("text").alias("text"))


def deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Return one row per distinct text in a sample. Conflicting labels resolve to 1."""
    resolved_label = F.max(struct("label", "weight")).alias("chosen")
    return (
        repartition_for_explode(sample, "text")
        .groupBy("text")
        .agg(resolved_label)
        .select("text", "chosen.*")
    )
