"""Language identification by compression.

Each language has a raw-content zstandard dictionary made of sample texts. A text
is compressed with every dictionary, and the language whose dictionary gives the
smallest output wins. The relative gap to the runner-up is the score; a narrow
gap means that the text should be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
import zstandard as zstd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelval.llm.samples import sample_texts

UNDETERMINED = "und"
DICTIONARY_BYTES = 1 << 17
BLOCK_BYTES = 1024
MIN_SCORE = 0.02

_LETTER = regex.compile(r"\p{L}")
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def _plain(text: str) -> bytes:
    """Lower-cased UTF-8 with ASCII digits, marks and white space as single spaces."""
    return b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split())


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    per_language: int = 256, dictionary_bytes: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """One dictionary per label, from a bounded sample of the labelled texts.

    The sample holds the first 4,096 characters of up to ``per_language`` texts
    of each label; of those, a dictionary takes the last ``dictionary_bytes``.
    The texts that are later judged are never cut.
    """
    samples = sample_texts(labelled, text_col, lang_col, per_language)
    return {lang: b" ".join(map(_plain, texts))[-dictionary_bytes:] for lang, texts in samples.items()}


def _compressors(dictionaries: dict[str, bytes]) -> list[tuple[str, zstd.ZstdCompressor]]:
    """A compressor per language that also uses short matches, such as word endings."""
    made = []
    settings = zstd.ZstdCompressionParameters.from_level(3, min_match=4, write_checksum=False,
                                                         write_content_size=False, write_dict_id=False)
    for lang, content in sorted(dictionaries.items()):
        data = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(compression_params=settings)
        made.append((lang, zstd.ZstdCompressor(dict_data=data, compression_params=settings)))
    return made


def _judge(text: str | None, compressors: list) -> tuple[str, float]:
    if not text or not compressors or not _LETTER.search(text):
        return UNDETERMINED, 0.0
    plain = _plain(text)
    blocks = [plain[k:k + BLOCK_BYTES] for k in range(0, len(plain), BLOCK_BYTES)]
    sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in compressors)
    return sizes[0][1], 1.0 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0


def predict_language(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """``struct<lang, score>``: the best language of a whole text and its relative lead, 0 to 1.

    A text is compressed in blocks, so a long one is judged by all its parts.
    Null texts and texts without letters are ``und`` with score 0, and so is
    every text when no language was learned. Ties go to the first language in
    alphabetical order, with score 0.
    """

    @F.pandas_udf("lang string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = _compressors(dictionaries)
        for texts in batches:
            yield pd.DataFrame([_judge(t, compressors) for t in texts], columns=["lang", "score"])

    return judge(text)


def keep_identified(docs: DataFrame, labelled: DataFrame, text_col: str = "text",
                    lang_col: str = "lang", min_score: float = MIN_SCORE) -> DataFrame:
    """Rows whose language is clear; the others (no letters, or a narrow margin) go."""
    found = predict_language(F.col(text_col), learn_languages(labelled, text_col, lang_col))
    return docs.where(found["score"] >= min_score)
