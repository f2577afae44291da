"""Count tokens, skipping tokenizer merges for pre-tokens known to encode to a single token."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, struct
from sentencepiece import SentencePieceProcessor

from rightsledger.llm.documents import unnest_rows, text_or_empty
from rightsledger.llm.encoding import load_tokenizer, read_tokenizer
from rightsledger.llm.text_arrays import as_bytes, make_text_udf, split_before

# SentencePiece's whitespace marker.
_PIECE_SPACE = "▁"


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 4096) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and an ``over_limit`` flag to every row.

    The count matches what the tokenizer's library returns for the full ``text``, excluding BOS and
    EOS tokens: ``sentencepiece`` for a ``.model`` file and ``tokenizers`` for a ``.json`` file.
    Before the job starts, each vocabulary entry is encoded individually. Entries that encode to a
    single token skip the merge step when they appear as a pre-token.

    Null and empty texts have 0 bytes and 0 tokens, and ``over_limit`` is true only when
    ``n_tokens > limit``. Rows are counted independently, so other columns may contain nulls or
    duplicates. Existing columns with the same name as an output column are replaced. An empty table
    gives an empty result. No shuffle is required.
    """
    counter_cls = PieceCounter if tokenizer_file.endswith(".model") else PreTokenCounter
    counter = counter_cls(read_tokenizer(tokenizer_file))
    count_udf = make_text_udf(
        lambda texts: pa.array(counter.count(texts), pa.int64()), "long"
    )
    with_counts = docs.select(
        struct("*").alias("row"),
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        count_udf(text_or_empty()).alias("n_tokens"),
    )
    n_tokens = col("n_tokens")
    return unnest_rows(
        with_counts,
        n_bytes=col("n_bytes"),
        n_tokens=n_tokens,
        over_limit=n_tokens > limit,
    )


class PieceCounter:
    """Token counter for a SentencePiece model, which has no pre-tokenizer of its own.

    If no piece has a space after another character, no merge crosses the start of a run of spaces.
    Text can then be split there, dropping the one space that the model prepends to each segment.
    Texts are not split unless the model has both of these properties.
    """

    def __init__(self, model_proto: bytes):
        self.model = SentencePieceProcessor(model_proto=model_proto)
        pieces = [
            self.model.id_to_piece(piece_id) for piece_id in range(len(self.model))
        ]
        split_ids = self.model.encode(["a", "b"])
        joined_ids = self.model.encode("a b")
        self.can_cut = sum(split_ids, []) == joined_ids and not any(
            _PIECE_SPACE in piece.lstrip(_PIECE_SPACE) for piece in pieces
        )
        strings = sorted(
            {p.removeprefix(_PIECE_SPACE).replace(_PIECE_SPACE, " ") for p in pieces}
        )
        self.whole = pa.array(strings).filter(self._merged_lengths(strings) == 1)

    def _merged_lengths(self, strings: list[str]) -> np.ndarray:
        return np.fromiter(
            map(len, self.model.encode(strings, num_threads=1)), np.int64
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        data, offsets = as_bytes(texts)
        is_delimiter = np.append((data == ord(" ")) & self.can_cut, False)
        is_delimiter[1:] &= (data != ord(" ")) & (data != _PIECE_SPACE.encode()[-1])
        is_delimiter[offsets] = is_delimiter[offsets - 1] = False
        delimiter_indices = np.flatnonzero(is_delimiter)
        is_start = np.zeros(len(data) - len(delimiter_indices), bool)
        is_start[delimiter_indices - np.arange(len(delimiter_indices))] = True
        segments, text_offsets = split_before(
            data[~is_delimiter[:-1]],
            offsets - np.searchsorted(delimiter_indices, offsets),
            is_start,
        )

        distinct_segments = segments.dictionary.cast(pa.string())
        token_counts = np.ones(len(distinct_segments), np.int64)
        to_encode = pc.indices_nonzero(
            pc.invert(pc.is_in(distinct_segments, self.whole))
        ).to_numpy()
        if len(to_encode):
            token_counts[to_encode] = self._merged_lengths(
                distinct_segments.take(to_encode).to_pylist()
            )
        return np.diff(
            np.append(0, np.cumsum(token_counts[segments.indices.to_numpy()]))[
                text_offsets
            ]
        )


class PreTokenCounter:
    """Token counter for a ``tokenizers`` model, using its own normalizer and pre-tokenizer."""

    def __init__(self, tokenizer_json: bytes):
        self.tokenizer = load_tokenizer(tokenizer_json)
        self.added = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        tokenize = self.tokenizer.model.tokenize
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.whole = frozenset(
            token for token in vocabulary if len(tokenize(token)) == 1
        )

    def count(self, texts: pa.Array) -> list[int]:
        return [self._count_one(text) for text in texts.to_pylist()]

    def _count_one(self, text: str) -> int:
        tokenizer = self.tokenizer
        tokenize = self.tokenizer.model.tokenize
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        if not tokenizer.pre_tokenizer or any(
            token in text or token in normalized for token in self.added
        ):
            return len(tokenizer.encode(text, add_special_tokens=False))
        pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        return sum(
            1 if pre_token in self.whole else len(tokenize(pre_token))
            for pre_token, _ in pre_tokens
        )
