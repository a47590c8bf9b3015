"""Tokenize a batch of texts and build the features and edges for a skip-chain CRF.

A token is a run of letters, a run of digits, a newline or any other single symbol. Its *word* is a
case- and accent-insensitive hash, and its *shape* encodes its character class, case and length.
"""

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd

from kioskledger.llm.arrays import combine_hashes, group_offsets, positions_in_group
from kioskledger.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from kioskledger.llm.skip_chain import FactorGraph

Span = tuple[str, int, int]

# Edges link adjacent tokens, repeated words, and words that only share a stem.
NUM_EDGE_KINDS = 3
STEM_LENGTH = 5
CONTEXT_WINDOW = 3
# Phrases that precede a name in English, German, Spanish and French. Each is rare, so they share
# one feature.
CUE_PHRASES = (
    "Mr.|Mrs.|Ms.|Dr.|Prof.|Mr|Mrs|Dr|Miss|Dear|my name is|signed by|written by|please contact|"
    "\nName:|\nAuthor:|\nRegards,\n|\nSincerely,\n|Herr|Frau|ich heiße|señor|señora|me llamo|"
    "monsieur|madame|je m'appelle"
).split("|")

_SPACE, _MARK, _DIGIT, _LETTER, _CAPITAL = range(5)
_SHAPE_PUNCTUATION = "\n.,-@+()[]:/'"
_MAX_NUMBER_LENGTH = 20
_FREQUENCY_BINS = (1, 2, 3, 5, 9)
# Shape id order: other symbols, _SHAPE_PUNCTUATION, numbers by length, words by case and length.
_NUMBER_SHAPE_OFFSET = 1 + len(_SHAPE_PUNCTUATION)
_WORD_SHAPE_OFFSET = _NUMBER_SHAPE_OFFSET + _MAX_NUMBER_LENGTH
_NUM_SHAPES = 2 * (_WORD_SHAPE_OFFSET + 8)


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to character class and normalised character hash.

    The tables cover the Basic Multilingual Plane. Higher code points are clipped to the last entry.
    """

    def classify_char(char: str) -> int:
        if char.isalpha() or unicodedata.combining(char):
            return _CAPITAL if char.isupper() else _LETTER
        if char.isspace() and char != "\n":
            return _SPACE
        return _DIGIT if char.isdecimal() else _MARK

    chars = list(map(chr, range(2**16)))
    normalised = [ord(unicodedata.normalize("NFD", char.lower())[0]) for char in chars]
    return np.array(list(map(classify_char, chars)), np.uint8), combine_hashes(
        np.uint64(0), normalised
    )


@dataclass(frozen=True)
class Tokens:
    """Tokens for a batch of texts, concatenated with ``CONTEXT_WINDOW`` newlines around each text.

    ``starts``, ``ends`` and the per-text ``origins`` are code point offsets into the concatenation.
    ``real`` indexes the non-padding tokens, and ``matches`` holds each text's pattern spans.
    """

    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    real: np.ndarray
    words: np.ndarray
    stems: np.ndarray
    shapes: np.ndarray
    is_mention: np.ndarray
    matches: list[list[Span]]

    @classmethod
    def of(cls, texts: list[str]) -> "Tokens":
        """Tokenize full texts and run the PII patterns on those containing a digit or an @."""
        class_table, hash_table = _character_tables()
        padded_bytes = (
            ("\n" * CONTEXT_WINDOW).join(["", *texts, ""]).encode("utf-32-le")
        )
        code_points = np.frombuffer(padded_bytes, "<u4")
        text_offsets = CONTEXT_WINDOW + group_offsets(
            [len(text) + CONTEXT_WINDOW for text in texts]
        )

        char_classes = class_table.take(code_points, mode="clip")
        caseless_classes = np.minimum(char_classes, _LETTER)
        boundaries = np.flatnonzero(
            (np.diff(caseless_classes, prepend=np.uint8(_SPACE)) > 0)
            | (caseless_classes == _MARK)
        )
        is_token = caseless_classes.take(boundaries) != _SPACE
        starts = boundaries[is_token]
        ends = np.append(boundaries[1:], len(code_points))[is_token]
        lengths = ends - starts
        first_class = char_classes.take(starts)
        last_class = char_classes.take(ends - 1)

        char_positions = positions_in_group(lengths)
        char_hashes = hash_table.take(
            code_points[caseless_classes != _SPACE], mode="clip"
        )
        weighted_hashes = char_hashes * combine_hashes(
            np.uint64(1), np.arange(64)
        ).take(char_positions, mode="wrap")
        prefix_sums = np.append(np.uint64(0), weighted_hashes.cumsum())
        token_offsets = group_offsets(lengths)[:-1]
        words = prefix_sums[token_offsets + lengths] - prefix_sums[token_offsets]
        stems = (
            prefix_sums[token_offsets + lengths.clip(0, STEM_LENGTH)]
            - prefix_sums[token_offsets]
        )

        symbol_table = np.zeros(0x80, np.int64)
        symbol_table[list(_SHAPE_PUNCTUATION.encode())] = np.arange(
            1, _NUMBER_SHAPE_OFFSET
        )
        number_shapes = _NUMBER_SHAPE_OFFSET + lengths.clip(0, _MAX_NUMBER_LENGTH) - 1
        word_shapes = (
            _WORD_SHAPE_OFFSET
            + 4 * (first_class == _CAPITAL)
            + 2 * (last_class == _CAPITAL)
            + (lengths > 1)
        )
        symbol_shapes = symbol_table.take(code_points.take(starts), mode="clip")
        base_shapes = np.select(
            [first_class == _MARK, first_class == _DIGIT],
            [symbol_shapes, number_shapes],
            word_shapes,
        )
        shapes = 2 * base_shapes + (caseless_classes.take(starts - 1) == _SPACE)
        is_mention = ((first_class == _CAPITAL) & (lengths > 2)) | (
            (first_class == _DIGIT) & (lengths > 3)
        )

        padding_idx = np.searchsorted(starts, text_offsets)[:, None] - np.arange(
            1, CONTEXT_WINDOW + 1
        )
        non_padding_idx = np.delete(np.arange(len(starts)), padding_idx)
        trigger_offsets = starts[
            (first_class == _DIGIT) | (base_shapes == symbol_table[ord("@")])
        ]
        candidate_text_ids = set(
            np.searchsorted(text_offsets, trigger_offsets, side="right").tolist()
        )
        matches = [
            find_pattern_spans(text) if text_id in candidate_text_ids else []
            for text_id, text in enumerate(texts, 1)
        ]
        return cls(
            text_offsets,
            starts,
            ends,
            non_padding_idx,
            words,
            stems,
            shapes,
            is_mention,
            matches,
        )

    def labels(self, spans: list[list[Span]], kinds: tuple[str, ...]) -> np.ndarray:
        """Label each non-padding token with the 1-based kind index of an overlapping span, or 0."""
        labels = np.zeros(len(self.starts), np.int64)
        for text_offset, text_spans in zip(self.origins.tolist(), spans):
            for kind, start, end in text_spans:
                start_token = self.ends.searchsorted(text_offset + start, side="right")
                labels[start_token : self.starts.searchsorted(text_offset + end)] = (
                    kinds.index(kind) + 1
                )
        return labels.take(self.real)

    def spans(self, labels: np.ndarray, kinds: tuple[str, ...]) -> list[list[Span]]:
        """Merge runs of tokens with the same label into per-text spans. Inverse of :meth:`labels`."""
        padded_labels = np.zeros(len(self.starts), np.int64)
        padded_labels[self.real] = labels
        boundaries = np.flatnonzero(np.diff(padded_labels)) + 1
        spans_by_text = [[] for _ in self.matches]
        for start_token, end_token in zip(boundaries, boundaries[1:]):
            if padded_labels[start_token]:
                text_idx = (
                    self.origins.searchsorted(self.starts[start_token], side="right")
                    - 1
                )
                bounds = (
                    np.array([self.starts[start_token], self.ends[end_token - 1]])
                    - self.origins[text_idx]
                )
                spans_by_text[text_idx].append(
                    (kinds[padded_labels[start_token] - 1], *bounds.tolist())
                )
        return spans_by_text

    def graph(self, lexicon: pd.Index) -> FactorGraph:
        """Build the factor graph over non-padding tokens. Words not in ``lexicon`` share one id."""
        edges = [self._neighbours(), *self._skips()]
        word_degree, stem_degree = (
            np.bincount(np.concatenate(e), minlength=len(self.real)) for e in edges[1:]
        )
        word_ids = lexicon.get_indexer(self.words) + 1
        context = {
            offset: self.real + offset
            for offset in range(-CONTEXT_WINDOW, CONTEXT_WINDOW + 1)
        }
        shapes = {
            offset: self.shapes.take(positions) for offset, positions in context.items()
        }
        current_words = self.words.take(self.real)
        nearby_repeats = sum(
            self.words.take(context[offset]) == current_words
            for offset in (-2, -1, 1, 2)
        ).clip(0, 2)

        templates = [word_ids.take(positions) for positions in context.values()]
        templates += [
            shapes[0] * _NUM_SHAPES + context_shapes
            for context_shapes in shapes.values()
        ]
        templates += [
            self.labels(self.matches, PATTERN_KINDS),
            nearby_repeats,
            3 * word_degree + stem_degree,
        ]
        templates += [word_degree * _NUM_SHAPES + shapes[-1], *self._use_in_text()]
        templates.append(self._introduced() * _NUM_SHAPES + shapes[0])
        return FactorGraph(
            np.stack(templates) + _template_offsets(lexicon)[:-1, None], edges
        )

    def _introduced(self) -> np.ndarray:
        follows_cue = np.zeros(len(self.words) + 1, bool)
        for phrase in _tokenize_cue_phrases():
            cue_ends = np.flatnonzero(self.words == phrase[-1])
            for lookback, word in enumerate(phrase[::-1]):
                cue_ends = cue_ends[self.words.take(cue_ends - lookback) == word]
            follows_cue[cue_ends + 1] = True
        return follows_cue.take(self.real)

    def _use_in_text(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each mention's binned frequency in its text and whether it also occurs in lowercase."""
        is_text_start = np.diff(self.real, prepend=0) > 1
        text_word_ids, _ = pd.factorize(
            self.words.take(self.real) + is_text_start.cumsum(dtype=np.uint64)
        )
        is_mention = self.is_mention.take(self.real)
        mention_counts, total_counts = (
            np.bincount(text_word_ids, w).take(text_word_ids)
            for w in (is_mention, None)
        )
        frequency_bins = np.searchsorted(_FREQUENCY_BINS, mention_counts, side="right")
        return is_mention * frequency_bins, is_mention * (
            1 + (total_counts > mention_counts)
        )

    def _neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        left_idx = np.flatnonzero(np.diff(self.real) == 1)
        return left_idx, left_idx + 1

    def _skips(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Link each capitalised word or long number to the next one in its text with the same stem.

        Chaining mentions instead of linking all pairs keeps the edge count linear in word frequency.
        """
        mentions = np.flatnonzero(self.is_mention.take(self.real))
        mentions = mentions[np.argsort(self.stems[self.real[mentions]], kind="stable")]
        positions = self.real[mentions]
        text_ids = np.searchsorted(self.origins, self.starts[positions], side="right")
        is_linked = (
            (np.diff(self.stems[positions]) == 0)
            & (np.diff(text_ids) == 0)
            & (np.diff(positions) > 2)
        )
        is_same_word = np.diff(self.words[positions]) == 0
        return [
            (mentions[:-1][mask], mentions[1:][mask])
            for mask in (is_linked & is_same_word, is_linked & ~is_same_word)
        ]


@cache
def _tokenize_cue_phrases() -> list[np.ndarray]:
    return [
        tokens.words[tokens.real]
        for tokens in (Tokens.of([text]) for text in CUE_PHRASES)
    ]


def feature_count(lexicon: pd.Index) -> int:
    """Return the size of the feature space used by :meth:`Tokens.graph`."""
    return int(_template_offsets(lexicon)[-1])


def _template_offsets(lexicon: pd.Index) -> np.ndarray:
    window_size = 2 * CONTEXT_WINDOW + 1
    other_template_sizes = [
        len(PATTERN_KINDS) + 1,
        3,
        9,
        3 * _NUM_SHAPES,
        len(_FREQUENCY_BINS) + 1,
        3,
        2 * _NUM_SHAPES,
    ]
    return group_offsets(
        [len(lexicon) + 1] * window_size
        + [_NUM_SHAPES**2] * window_size
        + other_template_sizes
    )
