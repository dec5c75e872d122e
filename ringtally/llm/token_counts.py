"""Count the tokens a SentencePiece BPE model would produce, without building the token sequence."""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from sentencepiece import SentencePieceProcessor

from ringtally.llm.batches import WordCache
from ringtally.llm.corpus import read_vocabulary, select_texts
from ringtally.llm.merging import merge_pairs
from ringtally.task_rows import map_rows

# A word with its leading whitespace markers. Pieces never span two matches, so each is merged independently.
_MARKED_WORD = re.compile("▁*[^▁]+|▁+")


class TokenCounter:
    """Counts tokens as initial symbols minus merges, using only the model's merge ranks and normalisation."""

    def __init__(self, model_proto: bytes):
        self.model = model = SentencePieceProcessor(model_proto=model_proto)
        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = (
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in reserved_checks)
        )
        self.ranks = {
            model.id_to_piece(piece_id): -model.get_score(piece_id)
            for piece_id in regular_ids
        }
        self._word_counts = WordCache(self._count_word)

    def _count_word(self, word: str) -> int:
        ranks = self.ranks
        # Out-of-vocabulary characters never merge and fall back to one token per byte.
        n_symbols = sum(
            [1 if character in ranks else len(character.encode()) for character in word]
        )
        return n_symbols - merge_pairs(word, ranks)[0]

    def count(self, text: str) -> int:
        return sum(
            map(
                self._word_counts.__getitem__,
                _MARKED_WORD.findall(self.model.normalize(text)),
            )
        )

    def check(self) -> None:
        """Raise if any piece spans words, or if the count differs from the model's on a sample text.

        The sample consists of vocabulary pieces and two out-of-vocabulary characters.
        """
        sample = (
            "".join(list(self.ranks)[::16]).replace("▁", " ") + "\U0010fffd\U0010fffd"
        )
        if not all(map(_MARKED_WORD.fullmatch, self.ranks)) or self.count(
            sample
        ) != len(self.model.encode(sample)):
            raise ValueError(
                "expected a BPE model with byte fallback whose pieces stay within words"
            )


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each document's full text, excluding BOS and EOS tokens.

    Both counts are 0 for null and empty texts, and strings like `<s>` are treated as plain text. Each input row produces
    one output row, including duplicates and rows with a null id; other columns are ignored. No shuffle is required.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(model_file)
    )
    TokenCounter(model_broadcast.value).check()

    def count_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        counter = None
        for doc_id, text, n_bytes in rows:
            counter = counter or TokenCounter(model_broadcast.value)
            yield doc_id, n_bytes, counter.count(text)

    texts = select_texts(docs).withColumn("n_bytes", octet_length("text"))
    return map_rows(texts, count_partition, "doc_id long, n_bytes long, n_tokens long")
