"""Language, quality, token counts and web archives.  All texts and labels are invented."""

from __future__ import annotations

import os
import random

import pytest
import zstandard
from pyspark.sql import functions as F

from clinlake.llm import language_id, quality, token_counts, warc

SYLLABLES = {"aa": "ka lo mi ter son der".split(), "bb": "qué ño ra ción lu es".split(), "cc": "sch ung ein ß lich der".split()}


def invented_prose(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n))


def test_language_on_texts_not_learned(spark):
    rng = random.Random(9)
    rows = [(i, invented_prose(rng, lang, rng.randrange(5, 200)), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=300))]
    schema = "doc_id long, text string, lang string"
    docs = spark.createDataFrame(rows, schema)
    model = language_id.train(docs.filter("doc_id < 200"))
    odd = [(900, None, "x"), (901, "", "x"), (902, "123 *** \n", "x"), (903, rows[250][1].upper() + " %%%", rows[250][2]), (904, rows[251][1] * 2000, rows[251][2])]
    got = {r.doc_id: r for r in language_id.identify_languages(docs.unionByName(spark.createDataFrame(odd, schema)), model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in rows[200:]) >= 98
    assert [got[i].lang_pred for i in range(900, 905)] == ["und"] * 3 + [rows[250][2], rows[251][2]]
    assert all(0 <= r.score <= 1 for r in got.values())
    alone = language_id.identify_languages(docs.filter("doc_id = 250"), model).first()
    assert alone == got[250]
    nothing = language_id.train(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}


def test_quality_on_labels_not_learned(spark):
    rng = random.Random(3)

    def text(good):
        words = invented_prose(rng, "aa", rng.randrange(20, 90)).split()
        return " ".join(words) + "." if good else rng.choice([" | ".join(words), " ".join(w + "$$$" for w in words), " ".join(words[:6] * 9)])

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(900)]
    docs = spark.createDataFrame([(i, t, "q") for i, t, _ in rows] + [(2000, None, "q"), (2001, "", "q"), (2002, "z" * 200_000, "q")], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 600] + [(1, None), (None, 1), (2000, 7)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.score_documents(docs, quality.train(docs, labels)).collect()}
    assert sum(got[i].predicted == q for i, _, q in rows[600:]) >= 290
    assert got[2000].score == got[2001].score and all(0 <= r.score <= 1 for r in got.values())
    untaught = quality.score_documents(docs, quality.train(docs, labels.limit(0))).collect()
    assert {round(r.score, 6) for r in untaught} == {0.5}


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_token_counts_equal_whole_text_encoding(spark, name):
    rng = random.Random(2)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [None, "", " ", "  a  b ", "<s> x </s> <|endoftext|>", "▁ a ▁b", "tab\tline\n\n end ", "9 8 _ _ é ß 漢字 かな"]
    texts += ["".join(rng.choice(["word", " ", "  ", "é", "7", "_", "\n", "'s", "漢", " in", " the"]) for _ in range(9000)) for _ in range(6)] + ["x" * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in token_counts.count_tokens(docs, path).collect()}
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        whole = [len(x) for x in SentencePieceProcessor(model_file=path).encode([t or "" for t in texts])]
    else:
        from tokenizers import Tokenizer

        whole = [len(x) for x in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [got[i].n_tokens for i in range(len(texts))] == whole
    assert [got[i].n_bytes for i in range(len(texts))] == [len((t or "").encode()) for t in texts]
    assert all(r.over_limit == (r.n_tokens > 4096) for r in got.values())


def test_archives_round_trip(spark, tmp_path):
    rng = random.Random(7)
    shared = "<p>" + invented_prose(rng, "bb", 60) + "</p>"
    pages = [(i, f"http://h{i % 5}.test/{i}", f"<html>{invented_prose(rng, 'bb', 80)}</html>" if i % 4 else shared) for i in range(400)]
    pages += [(900, "http://x.test/a\r\nWARC-Type: b", "short"), (901, None, "short"), (902, "u", None), (903, "u", ""), (904, "u", "line\r\n\r\nWARC/1.1\r\n" * 9), (None, "u", shared)]
    table = spark.createDataFrame([(*p, "k") for p in pages], "page_id long, url string, html string, original string")
    got = {r.page_id: r for r in warc.archive_pages(table, str(tmp_path)).collect()}
    for i, _, html in pages[:-1]:
        revisit = html == shared and i > 0
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 0) if revisit else ("response", None))
        assert got[i].html == (None if revisit else html or "") and got[i].payload_bytes == len((html or "").encode())
    assert len(got) == len(pages) and got[900].url == "http://x.test/a%0D%0AWARC-Type:%20b"
    files = list(tmp_path.iterdir())
    with_dictionary = [f.read_bytes() for f in files if f.read_bytes()[:4] == b"\x5d\x2a\x4d\x18"]
    assert with_dictionary
    size = int.from_bytes(with_dictionary[0][4:8], "little")
    first_frame = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(with_dictionary[0][8 : 8 + size])).decompressobj()
    record = first_frame.decompress(with_dictionary[0][8 + size :])
    assert record.startswith(b"WARC/1.1\r\n") and record.count(b"WARC/1.1\r\nWARC-Type") == 1
    assert warc.archive_pages(table.limit(0), str(tmp_path / "none")).count() == 0
    assert table.agg(F.count("original")).first()[0] == len(pages)
