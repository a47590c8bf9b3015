"""Generate synthetic training examples for a corpus without PII labels.

Synthetic names, numbers and addresses are injected into a sample of the corpus, so a model learns
both the contexts that signal PII and what the corpus looks like without it. Hard negatives are also
injected; otherwise capitalisation or a long number alone would be enough to predict PII.
"""

import random
import re
from collections.abc import Iterator, Sequence
from string import Formatter, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, length, max_by, when

from kioskledger.llm.columns import RANDOM_BITS, seeded_random
from kioskledger.llm.pii_features import CUE_PHRASES
from kioskledger.llm.runtime import map_batches, valid_utf8_text

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

# Template syntax: {kind:template} marks a PII span. The placeholders are # (digit), ! (uppercase
# letter), ~ (lowercase word) and ^ (capitalised word).
NAME_TEMPLATES = ("^", "^ ^", "^ ^", "^ ^ ^", "^ ^-^")
PHONE_CUES = (
    "call",
    "call me on",
    "tel.",
    "phone:",
    "phone",
    "fax",
    "mobile",
    "Telefon",
)
PHONE_TEMPLATES = (
    "#######",
    "##########",
    "###########",
    "#### ######",
    "###-####",
    "### #### ####",
)
OTHER_PII_TEMPLATES = (
    "{phone:###-###-####}|{phone:(###) ###-####}|{phone:###.###.####}|{phone:+## ### #######}|"
    "{email:~ [at] ~ [dot] com}|{email:~ (at) ~.org}|{email:~[at]~.com}|{email:~.~@~.com}|"
    "{ip:1#.#.1##.##}|card ending in {card:####}|card number {card:#### #### #### ####}|"
    "{address:## ^ Street}|{address:### ^ Road}|{address:# ^ ^ Avenue}|{address:#### ^ Lane}|"
    "{address:### ^ Street}|{address:## ^ Avenue}|{address:## rue ^}|{address:calle ^ ##}"
).split("|")
HARD_NEGATIVE_TEMPLATES = (
    "^|^|!!|!!!|^ ^|^ ^|the ^ ^|in ^|by ^|is ^|^ ^ ^|^-^|\n^: ^|\n^ ^\n|"
    "#######|##########|####|in 19##|"
    "order ########|number #####|on 20##-0#-1#|##/##/####|19##-20##|##.##|version #.#.##|#,###|"
    "## ^|page ###|(####)|[##]|at ~|################|call ~|dear ~|name ~|contact ~|~ street"
).split("|")


def generate_synthetic_examples(
    docs: DataFrame, num_examples: int = 1_600, max_length: int = 1_500, seed: int = 0
) -> DataFrame:
    """Return ``num_examples`` rows, each with a ``text`` and the ``spans`` of its injected PII.

    Each example is based on a random document of at most ``max_length`` characters, or on an empty
    text if the corpus has too few. The output is deterministic and independent of document order.
    """
    texts_df = docs.select(valid_utf8_text().alias("text"))
    sample_key = seeded_random(seed, "text")
    example_id = seeded_random(seed + 1, "text") % num_examples
    is_sampled = sample_key / 2.0**RANDOM_BITS < 8 * num_examples / max(docs.count(), 1)
    sampled_df = texts_df.filter(
        is_sampled & (length("text") <= max_length)
    ).withColumn("id", example_id)
    candidates_df = sampled_df.unionByName(
        docs.sparkSession.range(num_examples), allowMissingColumns=True
    )
    base_texts_df = candidates_df.groupBy("id").agg(
        max_by("text", when(isnotnull("text"), sample_key))
    )

    def inject_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = zip(*(column.to_pylist() for column in batch.columns))
        augmented_texts, spans = zip(
            *[
                inject_pii(text or "", random.Random(f"{seed} {row_id}"))
                for row_id, text in rows
            ]
        )
        yield pa.record_batch(
            {"text": augmented_texts, "spans": pa.array(spans, ARROW_SPANS_TYPE)}
        )

    return map_batches(base_texts_df, inject_batch, f"text string, spans {SPANS_TYPE}")


def inject_pii(text: str, rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    """Insert synthetic phrases between words or sentences, returning the text and its PII spans."""
    words = re.split(r"(?<=\s)", text.replace("{", "{{").replace("}", "}}"))
    for phrase in _generate_phrases(rng):
        prefix = rng.choice(["", "", "", "\n", _fill_template("~. ", rng)])
        suffix = _fill_template(
            rng.choice([" ~ "] * 3 + [", ~ ", "'s ~ ", ". ^ ", ".\n"]), rng
        )
        words.insert(rng.randrange(len(words)), prefix + phrase + suffix)

    augmented_text, spans = "", []
    for literal_text, kind, pii_value, _ in Formatter().parse(
        "".join(words).replace("\n ", "\n")
    ):
        augmented_text += literal_text
        if kind:
            spans.append(
                (kind, len(augmented_text), len(augmented_text) + len(pii_value))
            )
            augmented_text += pii_value
    return augmented_text, spans


def _generate_phrases(rng: random.Random) -> Iterator[str]:
    """Yield PII phrases and hard negatives.

    A name or phone number is introduced once with a cue phrase and may be repeated without one.
    """

    def sample_phrases(templates: Sequence[str], max_count: int) -> list[str]:
        return [
            _fill_template(template, rng)
            for template in rng.choices(templates, k=rng.randint(0, max_count))
        ]

    def sample_variants(word: str) -> list[str]:
        return sample_phrases(
            [word] * 6 + [word.upper(), f"{word}s"], rng.choice([2, 2, 6])
        )

    for name in sample_phrases(NAME_TEMPLATES, 2):
        yield f"{rng.choice(CUE_PHRASES)} {{name:{name}}}"
        repeated_name = rng.choice([name, *name.split()])
        yield from (f"{{name:{mention}}}" for mention in sample_variants(repeated_name))
    for number in sample_phrases(PHONE_TEMPLATES, 1):
        yield f"{rng.choice(PHONE_CUES)} {{phone:{number}}}"
        yield from sample_phrases([f"{{phone:{number}}}"], 2)
    yield from sample_phrases(OTHER_PII_TEMPLATES, 3)
    for hard_negative in sample_phrases(HARD_NEGATIVE_TEMPLATES, 8):
        yield hard_negative
        yield from (
            sample_variants(hard_negative)
            if hard_negative.istitle()
            else sample_phrases([hard_negative], 1)
        )


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(placeholder: re.Match) -> str:
        if placeholder[0] in "#!":
            return rng.choice(digits if placeholder[0] == "#" else ascii_uppercase)
        word = "".join(rng.choices(ascii_lowercase, k=rng.randint(5, 9)))
        return word.title() if placeholder[0] == "^" else word

    return re.sub("[#!~^]", fill_placeholder, template)
