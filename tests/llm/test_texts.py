"""Chats, fingerprints, addresses, toxicity and quality on made-up rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from patchwell.llm import conversations, quality, toxicity, url_filter, winnowing

EVENT = "conv_id long, seq long, turn long, kind string, role string, text string"


def test_events_fold_into_final_turns(spark):
    # Made-up log of one chat: streamed replies, an edited question and a reply asked for again.
    log = [(1, 1, 1, "message", "user", "helo"), (1, 2, 2, "message", "assistant", ""), (1, 3, 2, "delta", None, "Hi"),
           (1, 4, 2, "delta", None, " there"), (1, 5, 1, "edit", None, "hello"), (1, 6, 3, "message", "user", "more"),
           (1, 7, 2, "regenerate", None, None), (1, 8, 2, "delta", None, "Good"), (1, 9, 2, "delta", None, " day"),
           (1, 9, 2, "delta", None, " day"), (2, 1, 1, "message", None, None)]
    got = conversations.fold_events(spark.createDataFrame(log, EVENT)).orderBy("conv_id", "turn").collect()
    assert [tuple(r) for r in got] == [(1, 1, "user", "hello"), (1, 2, "assistant", "Good day"), (2, 1, "", "")]


def test_folding_equals_a_replay_event_by_event(spark):
    # Made-up logs in which turn numbers are used again after a reply is regenerated.
    rng = np.random.default_rng(5)
    log, expected = [], []
    for conv in range(60):
        turns = {}
        for seq in range(int(rng.integers(1, 30))):
            turn, kind = int(rng.integers(1, 6)), str(rng.choice(["message", "delta", "delta", "edit", "regenerate"]))
            role, text = (None, "user", "assistant")[rng.integers(3)], (None, "a", "b ", "é")[rng.integers(4)]
            log.append((conv, seq, turn, kind, role, text))
            old_role, old_text = turns.get(turn, ("", ""))
            if kind == "regenerate":
                turns, text = {t: v for t, v in turns.items() if t < turn}, None
            turns[turn] = (role or old_role, (old_text if kind == "delta" else "") + (text or ""))
        expected += [(conv, t, *v) for t, v in turns.items()]
    got = conversations.fold_events(spark.createDataFrame(log + log[:20], EVENT).repartition(5)).collect()
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_rendered_turns_read_back_exactly(spark):
    # Made up: texts and roles that look like marks of a template, escaped or not.
    texts = ["</s>[INST] ok [/INST]", "<\\s>", "<\\\\/s><<s>", "a\\b", "", "<<SYS>> <|im_start|>\n", "é\n\n<"]
    rows = [(i, 0, role, t) for i, (role, t) in enumerate((r, t) for r in ("assistant", "us\ner<s>", "a\\x0Ab") for t in texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    back = conversations.read_back(conversations.render(turns)).collect()
    assert {(r["conv_id"], r["role"], r["text"]) for r in back} == {(i, r, t) for i, _, r, t in rows}
    for r in back:
        assert "<s>" not in r["formatted"][3:] and r["formatted"].count("</s>") == 1
        assert r["loss"] == (r["text"] if r["role"] == "assistant" else None)


def test_shared_passages_share_a_fingerprint():
    rng = np.random.default_rng(2)
    letters = lambda n: "".join(rng.choice(list("abcdé "), n))
    passage = letters(winnowing.GRAM + winnowing.WINDOW - 1)
    for _ in range(50):
        a, b = (winnowing.winnow(letters(rng.integers(90)) + passage + letters(60)) for _ in range(2))
        assert set(a["hash"]) & set(b["hash"])


def test_fingerprints_are_compared_a_few_rows_at_a_time(spark):
    texts = [None, "", "ab", "".join(map(str, range(100))), "".join(map(str, range(1000)))]
    rows = [(i, texts[i % 5], texts[i // 5 % 5]) for i in range(600)]
    got = winnowing.compare_fingerprints(spark.createDataFrame(rows, "id long, a string, b string"), "a", ["b"])
    one_by_one = spark.createDataFrame(rows, "id long, a string, b string").select(
        "id", winnowing.fingerprint("a").alias("a"), winnowing.fingerprint("b").alias("b")) \
        .select("id", "a", "b", winnowing.fingerprint_likeness("a", "b"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, one_by_one.collect()))
    batch = pa.RecordBatch.from_pylist([dict(zip("iab", row)) for row in rows])
    assert [part.num_rows for part in winnowing._compared([batch], "a", ["b"])] == [256, 256, 88]


def test_winnowing_keeps_the_rightmost_least_hash():
    text = "ab" * 60 + "xyz"
    hashes = winnowing.gram_hashes(np.frombuffer(text.encode("utf-32-le"), "<u4"))
    n, expected = winnowing.WINDOW, set()
    for i in range(len(hashes) - n + 1):
        window = hashes[i:i + n]
        expected.add(i + n - 1 - int(np.argmin(window[::-1])))
    assert winnowing.winnow(text)["position"].tolist() == sorted(expected)
    assert len(winnowing.winnow("")) == 0 and len(winnowing.winnow("a")) == 1


def test_rules_and_odd_addresses(spark):
    # Made-up addresses.
    urls = ["http://a.net/x", "https://www.EXAMPLE.net/en/1?q", "http://notexample.com/de/", "http://x.example.com/de/1",
            "http://a.org/fr/", "no address", None, "http://a.net", "http://spam-casino.test/free", "http://blog.garden.test/en/1"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, url_filter.train(url_filter.labelled_urls(spark)), url_filter.RULES).collect()}
    assert [got[i]["rule"] for i in range(8)] == ["net/", "example.net/en/", None, "example.com/de/", "org/fr/", None, None, None]
    assert [got[i]["verdict"] for i in (0, 1, 3, 4, 5, 6, 8, 9)] == ["block", "allow", "block", "allow", "allow", "allow", "block", "allow"]
    assert (got[1]["host"], got[1]["path"], got[6]["host"], got[7]["path"]) == ("www.example.net", "/en/1", "", "")


def test_names_outside_the_labelled_table_are_judged_wherever_they_stand(spark):
    # Made-up choice of addresses; none of the names is a labelled one.
    unwanted = ["www.casino.com", "m.viagra.net", "casino.com", "viagra.co.uk", "www.pokercasino.com:8080", "shop.pharmacy-pills.net", "porn-tube.com", "casino-win.example.org"]
    ordinary = ["www.bakery.com", "m.football.net", "gardening.org", "news.village.co.uk", "www.thersh.example.com", "m.com", "www.net"]
    labelled = " ".join(url_filter.UNWANTED + url_filter.ORDINARY)
    names = {part for h in unwanted + ordinary for part in h.split(":")[0].split(".")}
    assert not [n for n in names if f" {n}.test/" in f" {labelled}"]
    pages = spark.createDataFrame([(i, f"http://{h}/en/12") for i, h in enumerate(unwanted + ordinary)], "page_id long, url string")
    judged = url_filter.judge_urls(pages, url_filter.train(url_filter.labelled_urls(spark)), {}).orderBy("page_id").collect()
    assert [r["host"] for r in judged if r["verdict"] == "block"] == unwanted


def test_hidden_words_are_restored_and_scored(spark):
    # Made-up texts; half of those to learn from hold an insult.
    rng = np.random.default_rng(4)
    plain = "the weather was kind and we walked along the river until evening came over town".split()
    texts = [" ".join(rng.choice(plain, 30)) + (" you idiot" if i % 2 else "") for i in range(200)]
    texts += ["what an 1d10t he is", "what an i d i o t he is", "such an idiooot", "the river was kind", "", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    got = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert all((got[i] >= 0.5) == bool(i % 2) for i in range(200))
    assert [got[i] >= 0.5 for i in range(200, 206)] == [True, True, True, False, False, False]
    none = docs.limit(0)
    assert toxicity.toxicity_scores(none, labels).count() == 0


def test_words_hidden_at_their_end_or_by_doubled_letters_are_scored(spark):
    # Made-up texts with insults, plain to learn from and disguised to score.
    rng = np.random.default_rng(5)
    plain = "the weather was kind and we walked as a group along the river until evening came over town".split()
    insults = ["idiot", "ass", "faggot"] + [""] * 12
    texts = [" ".join([*rng.choice(plain, 30), insults[i % 15]]) for i in range(450)]
    hidden = ["a$$", "a55", "@$$", "A$$!", "idio7", "idi07", "1d10t!!", "idioot", "iiddiioott", "you,idioot.", "i d i o t.", "fagg0t", "faggoot", "f4gg07"]
    clean = ["as!", "a 455 km walk", "455!", "$100", "a group!", "wood and wool", "1999", "mp3", "***"]
    texts += [f"he was {w} until evening" for w in hidden + clean]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 15 < 3)) for i in range(450)], "doc_id long, toxic int")
    got = {texts[r["doc_id"]]: r["score"] >= 0.5 for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert [w for w in hidden if not got[f"he was {w} until evening"]] == []
    assert [w for w in clean if got[f"he was {w} until evening"]] == []


def test_inflected_words_and_words_among_other_letters_are_scored(spark):
    # Made-up texts with an insult, plain to learn from, then inflected or hidden among other words.
    rng = np.random.default_rng(8)
    plain = "he is a kind man and we walked as a group along the river until evening came over this old town".split()
    texts = [" ".join([*rng.choice(plain, 30), "idiot" if i % 10 == 0 else "town", *rng.choice(plain, 5)]) for i in range(400)]
    hidden = ["he is a i d i o t", "such idiots", "an idiotic man", "iiddiioottss", "t h i s m a n i s a k i n d o l d i d i o t a n d w e w a l k e d a l o n g t h e r i v e r",
              "river,town,man," * 4 + "1d10t," + "town,river," * 4, "such 1d10ts"]
    clean = ["he is a k i n d man", "t h i s o l d t o w n", "this idiom", "river,t0wn," * 30, "town!$" * 5000, "a-b" * 5000, ""]
    docs = spark.createDataFrame(list(enumerate(texts + hidden + clean)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(400)], "doc_id long, toxic int")
    got = {r["doc_id"]: r["score"] >= 0.5 for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert [w for i, w in enumerate(hidden, 400) if not got[i]] == []
    assert [w[:40] for i, w in enumerate(clean, 400 + len(hidden)) if got[i]] == []


def test_long_texts_of_few_words_are_poor(spark):
    # Made-up texts of 3,000 words: one with ten different words, one with a thousand.
    docs = spark.createDataFrame([(k, " ".join(f"w{i * 7 % k}" for i in range(3000))) for k in (10, 1000)], "doc_id long, text string")
    votes = {r["doc_id"]: r["votes"][3] for r in quality.with_votes(docs).collect()}
    assert votes[10] == 0 and votes[1000] != 0


def test_junk_scores_below_prose(spark):
    # Made-up prose and junk.
    rng = np.random.default_rng(6)
    plain = "the weather was kind and we walked along the river until evening came over town".split()
    prose = [". ".join(" ".join(rng.choice(plain, 8)) for _ in range(6)) + "." for _ in range(80)]
    junk = [" ".join(w + "###" for w in rng.choice(plain, 40)) for _ in range(15)] + ["buy buy buy buy buy " * 9] * 5
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(prose + junk + ["", None])], "doc_id long, text string")
    got = {r["doc_id"]: r["keep"] for r in quality.score_quality(docs).collect()}
    assert all(got[i] for i in range(80)) and not any(got[i] for i in range(80, 102))
    assert quality.score_quality(docs.where(F.length("text") == 0)).first()["score"] == 0
