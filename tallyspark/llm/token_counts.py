"""Token counts of whole texts, without shipping the tokens.

Texts stay where Spark read them: each task feeds its Arrow batches to the
tokenizer and returns lengths only. A byte-level tokenizer starts a new word
at every single blank between two visible characters, so a text may be cut
there without changing its tokens. The pieces between such cuts repeat a lot;
each task encodes a piece once and adds up remembered lengths, however long
the text. New pieces go to the tokenizer in batches of about equal bytes.
Tokenizers that look beyond a word (those that rewrite the text first, and
sentence-piece models) get whole texts in batches of about equal bytes.

Results per input row: a null text counts as empty; an empty text has no
tokens; repeated rows are counted each; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.columns import byte_length, read_corpus

TOKEN_LIMIT = 512
BATCH_BYTES = 1 << 20
# Piece lengths that one task remembers before it starts afresh. Longer pieces, such as
# whole texts without blanks, are not remembered, so a task holds some 200 MB at most.
REMEMBERED_PIECES = 500_000
LONGEST_REMEMBERED = 64

_TWO_BLANKS = re.compile(r"\s\s")
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")


def utf8_bytes(text: str) -> int:
    return len(text) if text.isascii() else len(text.encode())


def by_bytes(texts: Iterable[str], batch_bytes: int) -> Iterator[list[str]]:
    """Consecutive lists of texts holding about `batch_bytes` bytes each."""
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += utf8_bytes(text)
        if size >= batch_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def safe_pieces(text: str) -> list[str]:
    """Cut a text at single blanks between visible characters; the blank is dropped."""
    if _TWO_BLANKS.search(text):
        return _SAFE_CUT.split(text)
    parts = text.split(" ")
    if parts[0] and parts[-1]:
        return parts
    return _SAFE_CUT.split(text)


def cuts_at_blanks(definition: bytes) -> bool:
    """Whether a tokenizer definition splits words at blanks before it merges bytes."""
    spec = json.loads(definition)
    split = spec.get("pre_tokenizer") or {}
    return (
        split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        and not spec.get("normalizer") and not spec.get("post_processor")
        and not any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"]
                    for t in spec.get("added_tokens", []))
    )


def batch_lengths(definition: bytes, kind: str) -> Callable[[list[str]], list[int]]:
    """The function that gives a list of texts' token counts."""
    if kind == ".model":
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_str(definition.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def count_pieces(
    texts: list[str], lengths: Callable[[list[str]], list[int]], known: dict[str, int], batch_bytes: int
) -> list[int]:
    """Token counts of texts that may be cut at blanks. `known` holds lengths between calls.

    A piece after a cut is encoded with the blank that led to it.
    """
    counts: list[int] = []
    for group in by_bytes(texts, batch_bytes * 8):
        if len(known) > REMEMBERED_PIECES:
            known.clear()
        cut = [safe_pieces(t) for t in group]
        for parts in cut:
            parts[1:] = [" " + p for p in parts[1:]]
        new = set().union(*cut).difference(known)
        for batch in by_bytes(new, batch_bytes):
            known.update(zip(batch, lengths(batch), strict=True))
        counts += [sum(map(known.__getitem__, parts)) for parts in cut]
        for piece in new:
            if len(piece) > LONGEST_REMEMBERED:
                del known[piece]
    return counts


def token_counts(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
    limit: int = TOKEN_LIMIT, batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Per document: its id, bytes, tokens, and whether it has more than `limit` tokens.

    `tokenizer_file` is a `.json` tokenizer definition or a `.model`
    sentence-piece model, read once and sent to the tasks.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())
    kind = os.path.splitext(tokenizer_file)[1]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, by_piece = batch_lengths(shared.value, kind), kind == ".json" and cuts_at_blanks(shared.value)
        known: dict[str, int] = {"": 0}
        for batch in batches:
            texts = batch.column(2).to_pylist()
            if by_piece:
                counts = count_pieces(texts, lengths, known, batch_bytes)
            else:
                counts = [n for some in by_bytes(texts, batch_bytes) for n in lengths(some)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    wanted = docs.select(
        F.col(id_col).alias("id"), byte_length(F.col(text_col)).alias("n_bytes"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = wanted.schema["id"].dataType.simpleString()
    return wanted.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def count_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents with the 50k byte-level vocabulary.

    `tokenizer_dir` defaults to the folder named by TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(read_corpus(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
