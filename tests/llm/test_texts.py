"""Language, secrets, benchmark leaks and token ids of texts."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paceline.llm import decontamination, language_id, secret_scan, sentencepiece_backend, token_blocks, word_ids
from paceline.llm.tables import read
from tests.helpers import data_dir

ENGLISH = "the people of this town have always thought that the weather would be better in the other valley "
GERMAN = "die leute aus dieser stadt haben immer gedacht dass das wetter im anderen tal besser sein würde "


def test_language_of_held_out_documents(spark):
    docs = read(spark, data_dir("sf0.01"), "documents")
    got = language_id.document_languages(spark, data_dir("sf0.01")).join(docs, "doc_id").where("held_out and lang is not null")
    assert got.where("lang = lang_pred").count() / got.count() > 0.97


def test_language_shares_and_odd_texts(spark):
    model = language_id.train(spark.createDataFrame(
        [("en", ENGLISH), ("de", GERMAN), (None, "x"), ("en", None)], "lang string, text string"))
    docs = spark.createDataFrame([(1, ENGLISH * 3 + GERMAN), (2, GERMAN * 2000), (3, None), (4, ""), (5, "12 $ 😀"), (6, ENGLISH)],
                                 "lang_pred long, text string")
    rows = {r.lang_pred: r.identified for r in language_id.identify(docs, model).collect()}
    assert [rows[i].lang_pred for i in range(1, 7)] == ["en", "de", "und", "und", "und", "en"]
    assert rows[1].languages == ["de", "en"] and 0.65 < rows[1].score < 0.85
    assert rows[6].languages == ["en"] and rows[3].score == 0
    nothing = language_id.train(spark.createDataFrame([], "lang string, text string"))
    assert {r.identified.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}


def test_all_languages_of_a_text_are_found(spark):
    texts = {"en": ENGLISH, "de": GERMAN,
             "fr": "les gens de cette ville ont toujours pensé que le temps serait meilleur dans une autre vallée ",
             "fi": "tämän kaupungin ihmiset ovat aina ajatelleet että sää olisi parempi toisessa laaksossa ",
             "pl": "ludzie z tego miasta zawsze myśleli że pogoda byłaby lepsza w drugiej dolinie "}
    model = language_id.train(spark.createDataFrame(list(texts.items()), "lang string, text string"))
    docs = spark.createDataFrame([(1, "".join(t * 5 for t in texts.values())), (2, GERMAN * 5)], "doc_id long, text string")
    got = {r.doc_id: r.identified.languages for r in language_id.identify(docs, model).collect()}
    assert got == {1: sorted(texts), 2: ["de"]}


def test_words_encoded_once_give_the_ids_of_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    by_word, whole = token_blocks.word_encoder(path)(), token_blocks.library_encoder(path)()
    odd = ["", "  a b ", "It's J\u030c x\u00a0y \u00a0 z \x1c q <|endoftext|>", "a\x00b \u0301c e\u0301", "'s 't can't ' s",
           "ΣΑΣ İI 3.14 \u2003x", "\n\t", "x" * 3000, ENGLISH * 50 + GERMAN, "\u00a0", "日本語 😀👍🏽 ok"]
    for texts in (odd, odd[::-1], ["\u00a0 a"], [""]):
        assert [list(ids) for ids in by_word(texts)] == list(whole(texts))


def test_secrets(spark):
    # All of these credentials are made up for the test.
    key = "AKIA" + "Q7" * 8
    random64 = "kJ8vQz2LxW9mTfR4bYh7NcPdGs5eUa3X"
    texts = {1: f"é password = 'hunter22' {key} " + "0f" * 12, 2: "Passwort: geheim, ſecret=abcdefg token=abc", 3: None, 4: "",
             5: f"see {random64} there", 6: "zzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzz Donaudampfschifffahrtsgesellschaftskapitaen"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in secret_scan.find_secrets(docs).collect()}
    base = "assign:2:22,access:24:44,hex:45:69"
    assert (got[1].spans, got[1].n_assign, got[1].n_access, got[1].n_hex) == (base, 1, 1, 1)
    assert got[1].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    assert got[5].spans == "random:4:36" and got[5].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert [got[i].spans for i in (2, 3, 4, 6)] == [""] * 4
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0


def test_random_keys_at_the_end_of_a_path(spark):
    # These keys are made up for the test.
    key, path = "0NFqtcebkYO4FL8TNHI5rYPay1IcVT0k", "/hooks/services/incoming/events/"
    docs = spark.createDataFrame([(1, f"see {path}{key} there"), (2, f"{path}{'0f' * 12}/{key}"), (3, path)], "doc_id long, text string")
    got = {r.doc_id: r.spans for r in secret_scan.find_secrets(docs).collect()}
    assert got == {1: "random:36:68", 2: "hex:32:56,random:57:89", 3: ""}


def test_randomness_is_judged_over_the_whole_string():
    # Both strings are made up for the test.
    letters = np.random.default_rng(3).choice(list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/"), 20_000)
    assert secret_scan.ordinary_chance("".join(letters)) < 1e-9
    assert secret_scan.ordinary_chance("".join(letters[:5000]) + "a" * 20_000) == 1


def test_leaks_with_other_numbers(spark):
    item = "A train leaves at 9:30 with 120 people and 14 km later, when Anna boards, 120 people get off before noon"
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    other = item.replace("120", "75").replace("14 km", "9 miles").replace("Anna", "Boris")
    docs = spark.createDataFrame([
        (1, f"Intro. {item}. End."), (2, other), (3, item.replace("120 people get", "31 people get").replace("9:30", "120").replace("14", "120")),
        (4, ENGLISH * 50), (5, None), (6, ""), (7, "word " * 50_000 + item), (8, "too short")], "doc_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {(1, 1), (2, 1), (7, 1), (8, 2)}
    assert {r.doc_id for r in decontamination.keep_clean(docs, items).collect()} == {3, 4, 5, 6}
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0


def test_leaks_equal_a_comparison_of_all_pairs(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(data_dir("sf0.001") + "/benchmark.parquet").select("item_id", "text")
    # Documents made up for the test: items between other words, without an identifier, and repeated.
    asked = items.where("text is not null").orderBy("item_id").limit(8).collect()
    planted = [(None if n == 0 else -n, f"well then {row.text} and so on") for n, row in enumerate(asked)]
    docs = docs.unionByName(spark.createDataFrame(planted + planted[:3], "doc_id long, text string"))
    known, expected = [tuple(row) for row in items.distinct().collect() if row.text is not None], []
    for doc_id, text in docs.where("text is not null").collect():
        expected += [(doc_id, known[at][0], shared, n) for at, shared, n in
                     decontamination._held(text, [text for _, text in known], decontamination.WINDOW, decontamination.PERCENT)]
    got = [tuple(row) for row in decontamination.find_leaks(docs, items.unionByName(items)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str) and len(got) >= 11


def test_leaks_with_other_names_at_sentence_starts(spark):
    item = ("Anna has 12 apples in a basket. Boris gives her 5 more apples. Anna eats 3 of them on the way home. "
            "How many apples does Anna have left?")
    other = item.replace("Anna", "Clara").replace("Boris", "David").replace("12", "31")
    items = spark.createDataFrame([(1, item), (2, "What is the capital of France")], "item_id long, text string")
    docs = spark.createDataFrame([(1, other), (2, f"A first line. {other}"), (3, "Paris is the capital of France")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()} == {(1, 1), (2, 1)}


def test_leaks_ask_the_same_question(spark):
    item = "Tom buys 3 pens, 4 books and 7 maps in the shop near the river and carries them home"
    items = spark.createDataFrame([(1, "Was ist die Hauptstadt von Frankreich"), (2, item), (3, "Who wrote Hamlet?"), (4, "")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "Was ist die Aufgabe von Lehrern"), (2, "Was ist die Hauptstadt von Spanien"), (3, item.replace("4", "3").replace("7", "3")),
        (4, item.replace("4", "8").replace("7", "9")), (5, f"{ENGLISH * 30}Who wrote Hamlet? Nobody knows."), (6, "Who wrote Faust?"),
        # The numbers of another stretch do not count, nor do windows that lie far apart.
        (7, f"1 2 3 4 {ENGLISH * 9} {item}"), (8, f"{item[:44]} {ENGLISH * 9} {item[30:]}"), (9, "\x01 \x03 " + item)], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()} == {(2, 1), (4, 2), (5, 3), (7, 2), (9, 2)}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), min_size=1, max_size=1500))
def test_blocks_round_trip(ids):
    packed = b"xy" + token_blocks.pack_block(np.array(ids, dtype=np.uint32))
    assert token_blocks.unpack_block(packed, 2).tolist() == ids


def test_token_files(spark, scratch_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = {9: "Hello  world", 2: None, 4: "", 7: ENGLISH * 20_000, 5: "<|endoftext|> é 😀"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    token_blocks.write_tokens(docs, f"{scratch_dir}/ids", token_blocks.word_encoder(path), 2)
    library, start = Tokenizer.from_file(path), 0
    library.encode_special_tokens = True
    for row in token_blocks.read_tokens(spark, f"{scratch_dir}/ids").orderBy("doc_id").collect():
        ids = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, np.frombuffer(row.tokens, "<u4").tolist()) == (start, ids)
        start += len(ids)
    token_blocks.write_tokens(docs.limit(0), f"{scratch_dir}/none", token_blocks.library_encoder(path), 2)
    assert token_blocks.read_tokens(spark, f"{scratch_dir}/none").count() == 0


def test_pieces_equal_those_of_the_model_library(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    odd = ["", None, "  a  b ", "\n\n x\t\ty", "日本語 😀 ñ", "<s> a </s> <unk> <0x41>", "a" * 3000, " ", ENGLISH * 3000]
    docs = spark.createDataFrame(list(enumerate(odd, -100)), "doc_id long, text string").union(
        read(spark, data_dir("odd"), "documents").select("doc_id", "text"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in sentencepiece_backend.encode_texts(docs, path).collect():
        assert row.ids == library.encode(texts[row.doc_id]) and row.decoded == texts[row.doc_id] and row.same_text


def test_unigram_model_is_rebuilt():
    pieces = [("<unk>", 0.0, 2), ("▁", -2.0, 1), ("▁ab", -1.0, 1), ("a", -3.0, 1), ("b", -3.0, 1)]
    model = sentencepiece_backend.Model(pieces, 1, False, b"", True, True)
    encode = sentencepiece_backend.batch_encoder(sentencepiece_backend.build_tokenizer(model).to_str(),
                                                 sentencepiece_backend.word_pattern(model), True)
    assert encode(["ab  ba ", ""]) == [[2, 1, 4, 3], []]


def test_unigram_models_take_control_strings_for_text():
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("<0x41>", 0.0, 6), *((c, -3.0, 1) for c in "▁<s>\t\nunk0x41")]
    ids = {piece: i for i, (piece, _, _) in enumerate(pieces)}
    pieces = [p for i, p in enumerate(pieces) if ids[p[0]] == i or i < 3]
    ids = {piece: i for i, (piece, _, _) in enumerate(pieces)}
    model = sentencepiece_backend.Model(pieces, 1, False, b"", False, True)
    encode = sentencepiece_backend.batch_encoder(sentencepiece_backend.build_tokenizer(model).to_str(),
                                                 sentencepiece_backend.word_pattern(model), False)
    for text, kept in {"<s>": "<s>", "<unk>": "<unk>", "<0x41>": "<0x41>", "  \ts  s\n ": "\ts▁s\n", " s \n s ": "s▁\n▁s", " ": ""}.items():
        assert encode([text]) == [[ids[c] for c in kept]]


def test_words_are_known_whatever_punctuation_follows():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        apart = np.frombuffer(sentencepiece_backend.word_pattern(sentencepiece_backend.parse_model(file.read())), bool)
    texts = pa.array([" the  end.", "", " the end, é", "the"], pa.large_string()).slice(1)
    words, first = word_ids.cut(texts, apart)
    assert words.to_pylist() == [" the", " end", ",", " é", "the"] and first.tolist() == [0, 0, 4, 5]
    asked = []
    encode = word_ids.remembering(lambda new: asked.extend(new) or (np.arange(len(new), dtype=np.uint32), np.arange(1, len(new) + 1)))
    for _ in range(2):
        assert encode(words)[1].tolist() == [0, 1, 2, 3, 4, 5]
    assert asked == words.to_pylist()


def test_ids_that_are_not_utf8_decode_to_replacement_characters():
    pieces = pa.array([b" a", b"\xc3", b"\xa9"], pa.large_binary())
    ids = pa.array([[0, 1, 2], [], [1, 0]], pa.list_(pa.int32()))
    assert sentencepiece_backend.decode_ids(ids, pieces, True).to_pylist() == ["aé", "", "\ufffd a"]


def test_token_writer_learns_words_without_their_punctuation(monkeypatch):
    asked, ids_of_words = [], token_blocks._ids_of_words
    monkeypatch.setattr(token_blocks, "_ids_of_words", lambda tokenizer: lambda words: asked.extend(words) or ids_of_words(tokenizer)(words))
    token_blocks._remembering_encoder.cache_clear()
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["end end. end, 1.5 it's é. end."]
    assert [list(ids) for ids in token_blocks.word_encoder(path)()(texts)] == list(token_blocks.library_encoder(path)()(texts))
    token_blocks._remembering_encoder.cache_clear()
    assert asked == ["end", ".", ",", "1", ".5", "it", "'s", "é."]
