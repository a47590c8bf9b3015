"""Split CSV files into numbered records, processing each file's blocks in parallel.

A *block* contains the lines that start within one ``BLOCK_BYTES`` range. Quoted fields may contain
line breaks, so a block starts either at a new record or inside quotes, depending on the preceding
blocks. Large files are therefore parsed in three steps:

1. Scan each block under both initial quote states, counting the records that start in it and
   checking whether it ends inside quotes.
2. Run a prefix scan over these summaries to resolve each block's state and first record number.
3. Parse each block again. Only the header and records that span block boundaries are shuffled.

Input rows either hold a file's ``content`` inline or have a ``uri`` that tasks read blocks from.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    every,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    length,
    lit,
    nullif,
    regexp_instr,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)

from kioskledger.functions.csv_text import (
    split_fields,
    has_unclosed_quote,
    evaluate_once,
    split_records,
)
from kioskledger.operators.joins import broadcast_if_small
from kioskledger.operators.partitioning import repartition_for_explode
from kioskledger.schemas import FILE_KEY
from kioskledger.storage.files import file_content
from kioskledger.storage.scratch import materialize

BLOCK_BYTES = 4 * 2**20
# Size limit for copying an unreadable file to quarantine, since it must fit in one column value.
COPIED_BYTES = 64 * 2**20

_BLOCK_KEY = [*FILE_KEY, "block_no"]
_FILE_COLUMNS = [*FILE_KEY, "bytes", "digest", "problem", "file_records"]


def is_file_listing(files: DataFrame) -> bool:
    """Check whether the rows reference files by URI rather than holding their content inline."""
    return "uri" in files.columns


def file_size(files: DataFrame) -> Column:
    """Return the size in bytes, using the listing if available so filters need not open the file."""
    return col("length") if is_file_listing(files) else length("content").cast("bigint")


def read_sheet_chunks(files: DataFrame) -> DataFrame:
    """Read each file as one or more chunks of consecutive ``records``, numbered from ``first_no``.

    Record 0 is the header. Every row includes the file's ``bytes``, ``digest``, ``file_records`` and
    parsed ``header``. An unreadable file yields a single row with its ``problem``, its ``content``
    and one empty record.
    """
    small_files, large_files = _split_by_size(files)
    chunks = _parse_single_block_files(small_files)
    return (
        chunks
        if large_files is None
        else chunks.unionByName(_parse_multi_block_files(large_files))
    )


def compute_content_digests(files: DataFrame) -> DataFrame:
    """Compute the same 64-bit ``digest`` as :func:`read_sheet_chunks` without parsing records."""
    small_files, large_files = _split_by_size(files)
    digests = small_files.select(*FILE_KEY, xxhash64("content").alias("digest"))
    if large_files is None:
        return digests
    blocks_by_file = _with_content(_split_into_blocks(large_files)).groupBy(*FILE_KEY)
    return digests.union(blocks_by_file.agg(bit_xor(_block_digest())))


def _split_by_size(files: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return single-block files with their content, and multi-block files (``None`` if empty)."""
    if "length" in files.columns and not is_file_listing(files):
        # Content derived from listed files (e.g. converted workbooks) would be computed twice.
        files = materialize(files)
    files_with_size = files.withColumn("bytes", file_size(files))
    is_large = col("bytes") > BLOCK_BYTES
    small_files = files_with_size.filter(~is_large)
    large_files = files_with_size.filter(is_large)
    if is_file_listing(files):
        small_files = repartition_for_explode(
            small_files.drop("content"), *FILE_KEY
        ).withColumn("content", file_content())
    return small_files, None if large_files.select("bytes").isEmpty() else large_files


def _decode_text(is_first_block: Column) -> Column:
    """Decode ``content`` and strip the file's byte-order mark; return null for invalid UTF-8."""
    bom_pattern = when(is_first_block, "\\A\ufeff").otherwise("\\A")
    return regexp_replace(
        try_validate_utf8(col("content").cast("string")), bom_pattern, lit("")
    )


def _file_error(is_utf8: Column, ends_in_quotes: Column, records: Column) -> Column:
    error = when(~is_utf8, "not_utf8").when(ends_in_quotes, "open_quote")
    return error.when(records == 0, "no_header")


def _parse_single_block_files(files: DataFrame) -> DataFrame:
    records = col("records")
    is_readable = isnull("problem")
    record_count = array_size(records).cast("bigint")
    validated = files.withColumn(
        "records", evaluate_once(split_records(_decode_text(lit(True))))
    ).withColumns(
        {
            "digest": xxhash64("content"),
            "problem": _file_error(
                records.isNotNull(), has_unclosed_quote(records), record_count
            ),
            "file_records": record_count,
        }
    )
    return validated.select(
        *_FILE_COLUMNS,
        when(~is_readable, col("content")).alias("content"),
        when(is_readable, split_fields(get(records, 0))).alias("header"),
        lit(0).cast("bigint").alias("first_no"),
        when(is_readable, records).otherwise(array(lit(""))).alias("records"),
    )


def _split_into_blocks(files: DataFrame) -> DataFrame:
    """Split files into blocks and repartition by block key. Listed files are not read yet."""
    block_numbers = sequence(lit(0), floor((col("bytes") - 1) / BLOCK_BYTES))
    if is_file_listing(files):
        block_refs = files.select(
            *FILE_KEY, "uri", "length", explode(block_numbers).alias("block_no")
        )
        return materialize(repartition_for_explode(block_refs, *_BLOCK_KEY))

    def find_first_line_offset(block_no: Column) -> Column:
        search_offset = block_no * BLOCK_BYTES - 1
        search_text = decode(
            substring("content", search_offset + 1, BLOCK_BYTES), "ISO-8859-1"
        )
        line_offset = search_offset + nullif(
            regexp_instr(search_text, lit(r"[\r\n]")), lit(0)
        )
        return when(block_no == 0, 0).otherwise(line_offset)

    def slice_block(start: Column, index: Column) -> Column:
        end = coalesce(get("starts", index + 1), "bytes")
        content = substring("content", start + 1, end - start).alias("content")
        return struct(floor(start / BLOCK_BYTES).alias("block_no"), content)

    files_with_offsets = files.withColumn(
        "starts",
        evaluate_once(array_compact(transform(block_numbers, find_first_line_offset))),
    )
    blocks = files_with_offsets.select(
        *FILE_KEY, inline(transform("starts", slice_block))
    )
    return materialize(repartition_for_explode(blocks, *_BLOCK_KEY))


def _with_content(blocks: DataFrame) -> DataFrame:
    if not is_file_listing(blocks):
        return blocks
    start = col("block_no") * BLOCK_BYTES
    return blocks.withColumn("content", file_content(start, start + BLOCK_BYTES))


def _block_digest() -> Column:
    return when(length("content") > 0, xxhash64("block_no", "content"))


def _block_records(starts_in_quotes: Column) -> Column:
    """Split a block into records, prepending a quote if it starts inside a quoted field."""
    return split_records(
        concat(
            when(starts_in_quotes, '"').otherwise(""),
            _decode_text(col("block_no") == 0),
        )
    )


def _scan_blocks(blocks: DataFrame) -> DataFrame:
    """Compute each block's size, hash and ``outcomes`` when starting outside and inside quotes."""

    def summarize_records(records: Column, continuation_count: Column) -> Column:
        new_record_count = array_size(records) - continuation_count
        return struct(
            new_record_count.alias("starts"),
            has_unclosed_quote(records).alias("ends_inside"),
        )

    records_by_state = array(_block_records(lit(False)), _block_records(lit(True)))
    return _with_content(blocks).select(
        *_BLOCK_KEY,
        length("content").alias("bytes"),
        _block_digest().alias("digest"),
        transform(records_by_state, summarize_records).alias("outcomes"),
    )


def _resolve_block_states(scanned_blocks: DataFrame) -> DataFrame:
    """Resolve each block's quote states (``inside``, ``ends_inside``) and its ``first_no``.

    A block either preserves the quote state, toggles it, or resets it to a fixed value. Its end
    state is therefore that of the latest reset, inverted once for every toggle since.
    """
    block_window = Window.partitionBy(*FILE_KEY).orderBy("block_no")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    file_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    end_from_outside, end_from_inside = (
        col("outcomes")[state]["ends_inside"] for state in (0, 1)
    )
    toggle_parity = (
        count_if(end_from_outside & ~end_from_inside).over(running_window) % 2 == 1
    )
    reset_state = when(
        end_from_outside == end_from_inside, end_from_outside != col("flipped")
    )
    base_state = (
        last(reset_state, ignorenulls=True).over(running_window).eqNullSafe(True)
    )
    block_states = (
        scanned_blocks.withColumn("flipped", toggle_parity)
        .withColumn("ends_inside", base_state != col("flipped"))
        .withColumn("inside", lag("ends_inside", default=False).over(block_window))
    )

    continuation_count = col("inside").cast("int")
    new_record_count = get("outcomes", continuation_count)["starts"]
    record_count = F.sum(new_record_count).over(file_window)
    is_utf8 = every(new_record_count.isNotNull()).over(file_window)
    return block_states.select(
        *_BLOCK_KEY,
        "inside",
        "ends_inside",
        (
            F.sum(new_record_count).over(running_window)
            - new_record_count
            - continuation_count
        ).alias("first_no"),
        F.sum("bytes").over(file_window).alias("bytes"),
        bit_xor("digest").over(file_window).alias("digest"),
        _file_error(is_utf8, last("ends_inside").over(file_window), record_count).alias(
            "problem"
        ),
        record_count.alias("file_records"),
    )


def _parse_multi_block_files(files: DataFrame) -> DataFrame:
    blocks = _split_into_blocks(files)
    block_states = materialize(_resolve_block_states(_scan_blocks(blocks)))
    readable_states = block_states.filter(isnull("problem"))
    starts_in_quotes = col("inside")
    first_no = col("first_no")

    def parse_blocks(states: DataFrame) -> DataFrame:
        selected_blocks = _with_content(
            blocks.join(broadcast_if_small(states), _BLOCK_KEY)
        )
        return selected_blocks.withColumn(
            "records", evaluate_once(_block_records(starts_in_quotes))
        )

    # Handle a block's first or last record separately if it is the header or spans blocks.
    leading_count = (starts_in_quotes | (first_no == 0)).cast("int")
    trailing_count = col("ends_inside").cast("int")
    interior_count = array_size("records") - leading_count - trailing_count
    boundary_blocks = parse_blocks(
        readable_states.filter(leading_count + trailing_count > 0)
    )
    boundary_chunks = materialize(
        _merge_record_fragments(boundary_blocks, leading_count, interior_count)
    )
    headers = boundary_chunks.filter(first_no == 0).select(
        *FILE_KEY, split_fields(get("records", 0)).alias("header")
    )

    blocks_with_interior = parse_blocks(readable_states.join(headers, FILE_KEY)).filter(
        interior_count > 0
    )
    interior_chunks = blocks_with_interior.select(
        *_FILE_COLUMNS,
        "header",
        (first_no + leading_count).alias("first_no"),
        F.slice("records", leading_count + 1, interior_count).alias("records"),
    )
    chunks = interior_chunks.unionByName(boundary_chunks.join(headers, FILE_KEY))
    return chunks.unionByName(
        _get_unreadable_files(block_states, files), allowMissingColumns=True
    )


def _merge_record_fragments(
    blocks: DataFrame, leading_count: Column, own: Column
) -> DataFrame:
    """Reassemble headers and records that span blocks, returning one chunk per record.

    ``own`` is the number of interior records in each block, which are skipped.
    """

    def build_fragment(text: Column, index: Column) -> Column:
        without_added_quote = substr(
            text, 1 + (col("inside") & (index == 0)).cast("int")
        )
        part = struct("block_no", without_added_quote.alias("text")).alias("part")
        fragment = struct((col("first_no") + index).alias("first_no"), part)
        return when((index < leading_count) | (index >= leading_count + own), fragment)

    fragment_array = array_compact(transform("records", build_fragment))
    fragments = blocks.select(*_FILE_COLUMNS, inline(fragment_array))
    record = array_join(sort_array(collect_list("part"))["text"], "")
    return fragments.groupBy(*_FILE_COLUMNS, "first_no").agg(
        array(record).alias("records")
    )


def _get_unreadable_files(block_states: DataFrame, files: DataFrame) -> DataFrame:
    unreadable_files = block_states.filter(
        isnotnull("problem") & (col("block_no") == 0)
    ).select(*_FILE_COLUMNS)
    keys_to_copy = broadcast_if_small(
        unreadable_files.filter(col("bytes") <= COPIED_BYTES).select(*FILE_KEY)
    )
    contents = files.join(keys_to_copy, FILE_KEY, "left_semi").select(
        *FILE_KEY, "content"
    )
    return contents.join(unreadable_files.hint("merge"), FILE_KEY, "right").withColumns(
        {"first_no": lit(0), "records": array(lit(""))}
    )
