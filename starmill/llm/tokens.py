"""Vectorized token counting for byte-level BPE.

The distinct pre-tokens of a batch are stored as one ragged array of symbols. Each iteration merges all
occurrences of each pre-token's lowest-ranked pair and drops pre-tokens that have no merges left. The
counts match those of the `tokenizers` library, without special tokens added, truncation or padding.
"""

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from starmill.llm.documents import doc_id, text_bytes
from starmill.llm.ragged import (
    Batches,
    from_binary,
    lengths_to_offsets,
    split_batches,
    row_sums,
    run_starts,
    concat_ranges,
    to_binary,
)

_BATCH_BYTES = 4 << 20
_NO_MERGE = np.iinfo(np.int32).max

_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)

# Contraction suffixes that byte-level BPE splits off after an apostrophe.
_CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]

# Matches about 1 MB of text, up to a space after a visible ASCII character, which is always a pre-token boundary.
_CHUNK_PATTERN = re.compile(rb".{1,1000000}.*?(?:(?<=[!-~])(?= )|\Z)", re.DOTALL)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each document, including duplicates.

    `tokenizer_file` is the JSON file of a byte-level BPE tokenizer, read only by the submitting process. Null
    text is treated as empty. A special token in a text counts as one token, and invalid UTF-8 is read as U+FFFD.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    encoding = BytePairEncoding(tokenizer_file)

    def count_partition_tokens(batches: Batches) -> Batches:
        pre_tokenizer = PreTokenizer()
        for batch in split_batches(batches, _BATCH_BYTES):
            texts = batch["text"].to_pylist()
            sizes = [len(text) for text in texts]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": sizes,
                    "n_tokens": encoding.count(texts, pre_tokenizer),
                }
            )

    return docs.select(doc_id(), text_bytes()).mapInArrow(
        count_partition_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


class PreTokenizer:
    """Splits text into runs of letters, numbers, whitespace or other characters. A space attaches to the next run."""

    def __init__(self):
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)

    def starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each pre-token. The texts must be valid UTF-8."""
        positions = np.flatnonzero((data & 0xC0) != 0x80)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        classes = self._classify(code_points)
        is_text_start = np.zeros(len(code_points) + 1, bool)
        is_text_start[np.searchsorted(positions, offsets)] = True

        # The last whitespace character before other text is split from its run; a space attaches to that text.
        is_last_whitespace = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_start[1:-1]
        )
        is_boundary = is_text_start.copy()
        is_boundary[1:-1] |= (classes[:-1] != classes[1:]) & ~(
            is_last_whitespace & (code_points[:-1] == ord(" "))
        )
        is_boundary[:-2] |= is_last_whitespace

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + step]]
                matches = matches[code_points[matches + step] == ord(letter)]
            is_boundary[matches + 1] = False
            is_boundary[matches + 1 + len(suffix)] = True
        return positions[is_boundary[:-1]]

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Look up and cache character classes using `tokenizers`, since Unicode versions differ on what is a letter."""
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        examples = {_LETTER: "a", _NUMBER: "0", _OTHER: "!"}
        for code in np.unique(
            code_points[self._kinds[code_points] == _UNSEEN]
        ).tolist():
            matching_classes = (
                char_class
                for char_class, example in examples.items()
                if len(pre_tokenize(example + chr(code))) == 1
            )
            self._kinds[code] = next(matching_classes, _SPACE)
        return self._kinds[code_points]


class BytePairEncoding:
    """A tokenizer's BPE merge rules, stored as arrays. Symbols 0 to 255 represent single bytes."""

    def __init__(self, tokenizer_file: str):
        merges, special_tokens = _read_tokenizer(tokenizer_file)
        tokens = [bytes([byte]) for byte in range(256)] + [
            token for a, b in merges for token in (a, b, a + b)
        ]
        symbols = {token: symbol for symbol, token in enumerate(dict.fromkeys(tokens))}
        pairs = np.array([symbols[a] << 32 | symbols[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._merged = np.array([symbols[a + b] for a, b in merges], np.int32)
        self._joinable = np.zeros(1 << 16, bool)
        self._joinable[[a[-1] << 8 | b[0] for a, b in merges]] = True
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")

    def count(self, texts: list[bytes], pre_tokenizer: PreTokenizer) -> np.ndarray:
        """Count the tokens in each text."""
        segments_by_text = [
            self._special.split(text.decode(errors="replace").encode())
            for text in texts
        ]
        chunks = [
            [chunk for segment in segments for chunk in _CHUNK_PATTERN.findall(segment)]
            for segments in segments_by_text
        ]
        batch = pa.record_batch({"text": pa.array(chain(*chunks), pa.large_binary())})
        counts = [
            self._count_plain(*from_binary(part["text"]), pre_tokenizer)
            for part in split_batches([batch], _BATCH_BYTES)
        ]
        special_counts = [len(segments) - 1 for segments in segments_by_text]
        return (
            row_sums(
                np.concatenate([[], *counts]),
                lengths_to_offsets(list(map(len, chunks))),
            )
            + special_counts
        )

    def _count_plain(
        self, data: np.ndarray, offsets: np.ndarray, pre_tokenizer: PreTokenizer
    ) -> np.ndarray:
        """Count the tokens in each text. The texts must not contain special tokens."""
        # Also split between bytes that no merge can join. This preserves counts and breaks up most very long pre-tokens.
        boundaries = np.ones(len(data) + 1, bool)
        boundaries[1:-1] = ~self._joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        boundaries[pre_tokenizer.starts(data, offsets)] = True
        boundaries = np.flatnonzero(boundaries)

        pre_tokens = to_binary(data, boundaries).dictionary_encode()
        counts = self._surviving_symbols(*from_binary(pre_tokens.dictionary))[
            pre_tokens.indices.to_numpy()
        ]
        return row_sums(counts, np.searchsorted(boundaries, offsets))

    def _surviving_symbols(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply all merges and return the number of symbols left in each sequence.

        `ranks` holds the merge rank of each symbol paired with the next one.
        """
        counts = np.diff(offsets)
        active = np.arange(len(counts))
        symbols = data.astype(np.int32)
        ranks = self._rank(symbols, np.arange(len(symbols)))
        while len(active):
            lengths = counts[active]
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            keep_mask = np.repeat(min_ranks != _NO_MERGE, lengths)
            merge_positions = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )

            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            counts[active] -= np.diff(np.searchsorted(merge_positions, offsets))
            ranks[merge_positions] = -1
            keep_mask[merge_positions + 1] = False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active = active[min_ranks != _NO_MERGE]

            # Only the pairs on either side of a merged symbol need their ranks recomputed.
            new_positions = np.flatnonzero(ranks < 0)
            for positions in (new_positions - 1, new_positions):
                ranks[positions] = self._rank(symbols, positions)
        return counts

    def _rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        pairs = symbols[positions].astype(np.int64) << 32 | symbols.take(
            positions + 1, mode="clip"
        )
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_MERGE)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of consecutive positions (as in "aaaa"), starting from the left."""
    run_lengths = np.diff(
        run_starts(positions - np.arange(len(positions))), append=len(positions)
    )
    return positions[concat_ranges(0, run_lengths) % 2 == 0]


def _read_tokenizer(path: str) -> tuple[list[tuple[bytes, bytes]], list[bytes]]:
    """Read a tokenizer file and return its merges in rank order and its added tokens."""
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    added_tokens = tokenizer["added_tokens"]
    unsupported_options = [
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            [
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ],
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        "merges" not in model
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # The file encodes printable bytes as themselves and all other bytes as code points starting at U+0100.
    alphabet = sorted(map(ord, ByteLevel.alphabet()))
    unicode_to_byte = dict(
        zip(
            (code for code in alphabet if code > 255),
            sorted(set(range(256)) - set(alphabet)),
        )
    )
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        tuple(part.translate(unicode_to_byte).encode("latin-1") for part in pair)
        for pair in pairs
    ]
    return merges, [token["content"].encode() for token in added_tokens]
