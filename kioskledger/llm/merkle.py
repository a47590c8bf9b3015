"""Fingerprint and diff texts using Merkle trees.

Equal roots mean equal texts, and differing subtrees contain the edits.

A tree has four levels: text, section, paragraph and sentence. A paragraph is a line plus any empty
lines after it. A section ends at empty lines, or at a paragraph selected by its checksum (one in
four). This content-defined chunking means an insertion leaves the surrounding sections unchanged.
Sentences cover every character, including whitespace. A node's digest is the SHA-256 of its level
and either its text or its children's digests.

Sections and paragraphs are split further after ``MAX_CHILDREN`` children. A tree has one row per
section, so no row holds more than a few thousand nodes and Spark can spill during the comparison.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    crc32,
    explode_outer,
    flatten,
    inline_outer,
    isnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    zip_with,
)

from kioskledger.llm.columns import (
    let,
    merge_spans,
    running_totals,
    split_into_runs,
    span,
    total,
    text_or_empty,
)
from kioskledger.operators.partitioning import repartition_for_explode

MAX_CHILDREN = 64
_SENTENCE_PATTERN = r"[^.!?。]*+[.!?。]++\s*+|[^.!?。]++"
_FULL_PARAGRAPH_PATTERN = rf"(?:[^.!?。\n]*+[.!?。]++[^\S\n]*+){{{MAX_CHILDREN}}}(?!\n)"
_PARAGRAPH_PATTERN = rf"{_FULL_PARAGRAPH_PATTERN}|[^\n]*+\n[\r\n]*+|[^\n]++"
_NODE_COLUMNS = ["digest", "start", "size"]


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add the hex-encoded root digest of each text's tree as ``fingerprint``.

    A null or empty text has a root without children. Rows are processed independently with no
    shuffle, so ids may be duplicated or null. A task needs a few hundred bytes of memory per line
    of its longest text.
    """
    return docs.withColumn(
        "fingerprint", _to_hex(_root_digest(_split_sections(text_or_empty())))
    )


def build_merkle_trees(texts: DataFrame) -> DataFrame:
    """Replace each row's ``text`` with its tree, as rows of ``digest``, ``start`` and ``size``.

    The root row has a null start. Every other row is a section, with its paragraphs and their
    sentences nested in ``children``. Existing columns with those four names are overwritten.
    """

    def build_row(
        start: Column, paragraphs: Column, root_digest: Column | None = None
    ) -> Column:
        digest = lit(root_digest).alias("digest")
        return struct(digest, start.alias("start"), paragraphs.alias("children"))

    def build_tree_rows(sections: Column) -> Column:
        sizes = transform(
            sections, lambda paragraphs: length(array_join(paragraphs, ""))
        )
        starts = F.slice(running_totals(array_prepend(sizes, 0)), 1, F.size(sections))
        root = build_row(lit(None), lit(None), _root_digest(sections))
        return concat(
            array(root),
            zip_with(
                starts, sections, lambda start, section: build_row(start, section)
            ),
        )

    texts_with_size = texts.drop(*_NODE_COLUMNS, "children").withColumn(
        "size", length(text_or_empty())
    )
    rows = texts_with_size.select(
        "*", inline_outer(let(_split_sections(text_or_empty()), build_tree_rows))
    ).drop("text")
    trees = rows.withColumn("children", _build_section_node(col("children")))
    node = col("children")
    node_columns = {
        n: when(isnull("start"), col(n)).otherwise(node[n]) for n in ("digest", "size")
    }
    return trees.withColumns({**node_columns, "children": node["children"]})


def compare_trees(trees: DataFrame, keys: Sequence[str], is_new: Column) -> DataFrame:
    """Diff the old and new tree for each key in the output of :func:`build_merkle_trees`.

    Matching subtrees are pruned level by level, and only the children of unmatched nodes are
    compared. The result is the spans ``removed`` from the old text and ``added`` to the new one.
    Spans cover whole sentences, and a moved sentence does not count as an edit. ``likeness`` is
    the fraction of both texts covered by matching subtrees, or 1 if both are empty. Each side also
    has ``_fingerprint`` and ``_size`` columns; these are null for a missing tree, which is
    otherwise treated as an empty text.

    No shuffle is needed if the trees are partitioned by a subset of the keys.
    """
    nodes = trees.select(*keys, is_new.alias("is_new"), *_NODE_COLUMNS, "children")
    for _ in ("sections", "paragraphs"):
        nodes = _opened(_drop_common_nodes(nodes, keys), keys)
    leaves = _drop_common_nodes(nodes, keys)

    start = col("start")
    size = col("size")
    is_root = isnull("start")
    side_filters = {"old": ~col("is_new"), "new": col("is_new")}
    diffs = leaves.groupBy(*keys).agg(
        *[
            F.max(when(is_side & is_root, struct(*_NODE_COLUMNS))).alias(side)
            for side, is_side in side_filters.items()
        ],
        *[
            collect_list(when(is_side & ~is_root, span(start, start + size))).alias(
                name
            )
            for name, is_side in zip(("removed", "added"), side_filters.values())
        ],
        try_divide(F.sum(when(~is_root, size)), F.sum(when(is_root, size))).alias(
            "changed"
        ),
    )
    return diffs.select(
        *keys,
        *[
            _to_hex(col(side)["digest"]).alias(f"{side}_fingerprint")
            for side in side_filters
        ],
        *[col(side)["size"].alias(f"{side}_size") for side in side_filters],
        (1 - coalesce("changed", lit(0.0))).alias("likeness"),
        *[merge_spans(col(name)).alias(name) for name in ("removed", "added")],
    )


def compare_versions(old_docs: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Run :func:`compare_trees` for each ``doc_id`` across two versions of a corpus.

    Null ids are treated as one id. For duplicate ids, the first text in code point order is used.
    """

    def tag_version(docs: DataFrame, is_new: bool) -> DataFrame:
        return docs.select(
            "doc_id", lit(is_new).alias("is_new"), text_or_empty().alias("text")
        )

    combined = repartition_for_explode(
        tag_version(old_docs, False).union(tag_version(new_docs, True)), "doc_id"
    )
    texts = combined.groupBy("doc_id", "is_new").agg(F.min("text").alias("text"))
    return compare_trees(build_merkle_trees(texts), ["doc_id"], col("is_new"))


def _split_sections(text: Column) -> Column:
    """Split a text into an array of sections, each an array of paragraph strings."""

    def ends_section(paragraph: Column, _: Column) -> Column:
        ends_with_blank_line = paragraph.endswith("\n\n") | paragraph.endswith("\n\r\n")
        return ends_with_blank_line | (crc32(paragraph) % 4 == 0)

    def split_into_chunks(run: Column) -> Column:
        starts = sequence(lit(1), F.size(run), lit(MAX_CHILDREN))
        return transform(starts, lambda start: F.slice(run, start, MAX_CHILDREN))

    paragraphs = regexp_extract_all(text, lit(_PARAGRAPH_PATTERN), 0)
    return flatten(
        transform(split_into_runs(paragraphs, ends_section), split_into_chunks)
    )


def _digest(level: str, content: Column) -> Column:
    return unhex(sha2(concat_ws("", lit(f"{level}:"), content), 256)).alias("digest")


def _to_hex(digest: Column) -> Column:
    return lower(F.hex(digest))


def _root_digest(sections: Column) -> Column:
    return _digest(
        "text",
        transform(sections, lambda s: _build_section_node(s)["digest"].cast("string")),
    )


def _build_section_node(paragraphs: Column) -> Column:
    def build_sentence_node(sentence: Column) -> Column:
        return struct(_digest("sentence", sentence), length(sentence).alias("size"))

    def build_paragraph_node(text: Column) -> Column:
        sentences = regexp_extract_all(text, lit(_SENTENCE_PATTERN), 0)
        return _build_parent_node(
            "paragraph", transform(sentences, build_sentence_node)
        )

    return _build_parent_node("section", transform(paragraphs, build_paragraph_node))


def _build_parent_node(level: str, children: Column) -> Column:
    def build_node(child_nodes: Column) -> Column:
        digest = _digest(level, child_nodes["digest"].cast("array<string>"))
        return struct(
            digest,
            total(child_nodes["size"]).alias("size"),
            child_nodes.alias("children"),
        )

    return let(children, build_node)


def _drop_common_nodes(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop nodes matched one-to-one between two trees. If one has extra copies, keep the last."""
    ordered_window = Window.partitionBy(*keys, "digest").orderBy("is_new", "start")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    old_count, new_count = (
        count_if(is_side).over(full_window)
        for is_side in (~col("is_new"), col("is_new"))
    )
    is_unmatched = row_number().over(ordered_window) > when(
        col("is_new"), 2 * old_count
    ).otherwise(new_count)
    return nodes.withColumn("stays", is_unmatched | isnull("start")).filter("stays")


def _opened(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each node into its children with their start offsets. Root rows are unchanged."""

    def add_start_offset(child: Column, index: Column) -> Column:
        return child.withField(
            "start", col("start") + total(F.slice("children.size", 1, index))
        )

    exploded = nodes.withColumn(
        "child", explode_outer(transform("children", add_start_offset))
    )
    child_fields = exploded.schema["child"].dataType.names
    node_columns = [
        coalesce(f"child.{name}", name).alias(name) for name in _NODE_COLUMNS
    ]
    return exploded.select(
        *keys,
        "is_new",
        *node_columns,
        *[f"child.{n}" for n in child_fields if n not in _NODE_COLUMNS],
    )
