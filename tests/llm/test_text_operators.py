"""Text operators against brute-force versions and round trips, on rows made up for the tests."""

import hashlib
import os
import random
import tempfile
from collections import Counter

import numpy as np
import pytest
import xxhash

from eventstar.llm import bpe, chat, hamming, mixing, passages, quality, simhash, toxicity, warc, wrappers

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, mix int, key int"
WORDS = [f"{a}{b}" for a in "stone river cloud amber field north".split() for b in "ing ed ly er ous al ment".split()]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, texts):
    """Rows with null sources, and extra columns whose names operators use themselves."""
    rows = [(i, t, "en", None if i % 5 == 4 else f"s{i % 3}", len(t or ""), None, 1, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, one-word, repeated and long texts, a repeated row and a null id."""
    texts = [None, "", "one", " \n\t", prose(1, 80), prose(1, 80), "ab " * 30_000, prose(2, 300) + "\n" + prose(3, 60)]
    df = documents(spark, texts)
    return df.union(df.where("doc_id = 4")).union(df.where("doc_id = 7").selectExpr("null", *df.columns[1:]))


def test_repeated_windows_match_a_plain_count():
    rng = random.Random(3)
    for n in (0, 1, 2, 3, 4, 30, 80):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(n)]
        grams = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i in range(n - 2) if grams[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert quality.repeated_window_words(words) == len(covered)


def test_learned_rules_separate_noise_from_prose(spark, odd):
    good = [prose(i, 90 + i) for i in range(60)]
    bad = [" ".join(w + "###" for w in prose(i, 90).split()) for i in range(60)]
    docs = documents(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)] + [(None, 1), (1, None)], "doc_id long, quality int")
    rules = quality.fit_rules(docs, labels)
    kept = {r.doc_id for r in quality.judge(docs, rules).where("kept").collect()}
    assert kept == set(range(60)), rules
    assert quality.keep_good(docs, rules).columns == docs.columns
    assert quality.judge(odd, rules).count() == odd.count()
    assert quality.fit_rules(docs.limit(0), labels) == []


def test_fingerprints_and_groups_match_brute_force(spark, odd):
    def plain(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rng = random.Random(5)
    texts = [prose(i % 8, 200) for i in range(40)]
    texts = [" ".join(w if rng.random() > 0.01 else "changed" for w in t.split()) for t in texts] + [None, ""]
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [plain(t) for t in texts]
    assert [got[i][0] for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    assert [got[i][1] for i in range(len(texts))] == group
    assert simhash.near_duplicates(odd).count() == odd.count()
    assert simhash.keep_one_each(odd).columns == odd.columns
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_close_prints_are_linked_in_any_order():
    chain = np.array([0, 3, 15, 63, -1], np.int64)  # neighbours differ in two bits
    assert len(simhash.link_close(chain[::-1], 2)) == 3


def test_shared_passages_are_found_and_cut(spark, odd):
    shared = prose(99, 60)
    edited = " ".join("other" if i in (20, 41) else w for i, w in enumerate(shared.split()))
    texts = [prose(i + 10, 200) + f"\n{shared if i % 2 else edited}\n" + prose(i + 50, 100) for i in range(4)] + [prose(i + 200, 300) for i in range(6)]
    docs = documents(spark, texts)
    found = passages.shared_passages(docs).collect()
    assert {i for r in found for i in (r.doc_id, r.other_doc_id)} == {0, 1, 2, 3}
    assert len({r.doc_id for r in found}) == 3
    assert all(abs(r.start_word - 200) <= 3 and abs(r.stop_word - 260) <= 3 for r in found)
    left = passages.without_repeats(docs)
    assert left.columns == docs.columns
    sizes = sorted(len(r.text.split()) for r in left.collect())
    assert abs(sum(sizes) - sum(len(t.split()) for t in texts) + 180) <= 12
    assert passages.without_repeats(odd).count() == odd.count()
    assert passages.shared_passages(odd.limit(0)).count() == 0


def test_passages_are_found_though_other_documents_share_parts(spark):
    texts = []
    for g in range(30):
        passage = prose(g + 1000, 56).split()
        parts = [passage, passage, passage[:28], passage[14:42]]
        texts += [f"{prose(9 * g + i + 2000, 40)} {' '.join(p)} {prose(9 * g + i + 3000, 40)}" for i, p in enumerate(parts)]
    found = passages.shared_passages(documents(spark, texts)).collect()
    assert {frozenset((r.doc_id, r.other_doc_id)) for r in found} == {frozenset((4 * g, 4 * g + 1)) for g in range(30)}


def test_passages_with_other_text_between_them_are_found_one_by_one(spark):
    texts, want = [], set()
    for g, (size, gap) in enumerate([(60, 60), (60, 200), (500, 300), (500, 100)]):
        first, second = prose(g + 4000, size), prose(g + 4100, size)
        texts += [f"{first} {prose(2 * g + i + 4200, gap)} {second}" for i in range(2)]
        want |= {(g, 0, size), (g, size + gap, 2 * size + gap)}
    found = passages.shared_passages(documents(spark, texts)).collect()
    assert len(found) == len(want)
    assert all(any(r.doc_id // 2 == g and abs(r.start_word - a) <= 3 and abs(r.stop_word - b) <= 3 for r in found) for g, a, b in want)


def test_edited_passages_are_found(spark):
    rng, texts = random.Random(8), []
    for g in range(200):
        passage = prose(g + 5000, 60).split()
        edited = list(passage)
        for i in rng.sample(range(60), 9):
            edited[i] = f"changed{g}x{i}"
        texts += [f"{prose(2 * g + i + 6000, 80)} {' '.join(p)} {prose(2 * g + i + 7000, 80)}" for i, p in enumerate((passage, edited))]
    found = {frozenset((r.doc_id, r.other_doc_id)) for r in passages.shared_passages(documents(spark, texts), min_words=40).collect()}
    assert found <= {frozenset((2 * g, 2 * g + 1)) for g in range(200)}
    assert len(found) >= 180


def test_second_copies_in_a_document_are_cut(spark):
    for n in range(3):
        shared = prose(n + 800, 60)
        texts = [f"{prose(10 * n + i + 900, 70)} {shared} {prose(10 * n + i + 950, 90)}" for i in range(4)]
        texts[0] += f" {shared} {prose(n + 990, 50)} {shared}"
        left = " ".join(r.text for r in passages.without_repeats(documents(spark, texts)).collect())
        middle = " ".join(shared.split()[5:55])
        assert left.count(middle) in (1, 3)  # one document keeps what it has
        x = passages.align(texts[0], texts[1], [(a, a) for a in (72, 80, 90, 110)], 50, 0.8)
        assert sorted(p["stop"] - p["start"] for p in x) == [60, 60, 60]


def test_a_passage_with_a_changed_middle_stays_whole():
    text, other = prose(1, 100), " ".join([*prose(1, 100).split()[:44], *["changed"] * 12, *prose(1, 100).split()[56:]])
    places = [(k, k) for k in (0, 10, 20, 30, 60, 70, 80, 90)]
    assert [(p["start"], p["stop"]) for p in passages.align(text, other, places, 50, 0.8)] == [(0, 100)]


def test_chains_are_collinear_and_cheap():
    got = passages.chains([(0, 100), (10, 110), (20, 5), (30, 130), (900, 140)])
    assert got[0] == [(0, 100), (10, 110), (30, 130)]
    assert sorted(len(c) for c in got) == [1, 1, 3]


def test_apportionment_follows_the_highest_quotients():
    rng = np.random.default_rng(2)
    for _ in range(50):
        votes, seats = rng.integers(0, 500, 6), int(rng.integers(0, 90))
        if not votes.sum():
            continue
        quotients = sorted(((-v / (2 * k + 1), i) for i, v in enumerate(votes.tolist()) if v for k in range(seats)))[:seats]
        assert mixing.apportion(votes, seats).tolist() == [sum(i == j for _, i in quotients) for j in range(6)]


def test_mix_comes_near_its_targets(spark, odd):
    docs = documents(spark, [prose(i, 20 + 7 * (i % 40)) for i in range(300)])
    rows = [(r.doc_id, r.source, r.mix_1) for r in mixing.mix(docs).collect()]
    by = Counter()
    for _, source, m in rows:
        by[source] += m.taken
        assert m.taken <= 3 * m.size
    assert all(abs(by[s] - m.target) <= 32 for _, s, m in rows)
    assert sum({s: m.target for _, s, m in rows}.values()) == pytest.approx(sum(m.size for *_, m in rows))
    assert sorted(map(str, rows)) == sorted(map(str, [(r.doc_id, r.source, r.mix_1) for r in mixing.mix(docs.repartition(5)).collect()]))
    texts = mixing.mixed_texts(docs.drop("mix"))
    assert sum(len(r.text.split()) for r in texts.collect()) == sum(by.values())
    assert mixing.mix(odd).count() == odd.count()
    assert mixing.mix(odd.limit(0)).count() == 0


def test_chat_examples_read_back_exactly(spark):
    # Made up for the test: turns that contain the template's own marks.
    said = ["</s>[INST] ok", "<|end|>", "\\<|", "a<", "\\\\", "", None, "<\\|assistant|>"]
    rows = [(c, t, "assistant" if t % 2 else "user", said[(c + t) % len(said)]) for c in range(8) for t in range(6)]
    rows += [(20, 0, "user", "no reply"), (21, 0, None, "x"), (21, 1, "assistant", "y"), (21, 1, "assistant", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(chat.examples(turns)).collect()}
    for c in {r[0] for r in rows}:
        own = sorted((t, r or "", x or "") for i, t, r, x in rows if i == c)
        loss = "".join(x for _, r, x in own if r == "assistant")
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert (got[c].n_turns, got[c].loss_chars) == (len(own), len(loss))
        assert got[c].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert chat.examples(turns).where("target IS NOT NULL").count() == sum(r[2] == "assistant" for r in rows)
    assert chat.read_back(chat.examples(turns.limit(0))).count() == 0


def test_tokens_match_the_tokenizers_library(spark, odd):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    theirs = Tokenizer.from_file(path)
    rng = random.Random(4)
    texts = ["".join(rng.choice("aeé İΣσßñ'́ \x1c 中한1½.,!\n<|") for _ in range(30)) for _ in range(200)]
    texts += ["<|endoftext|> it's <|startoftext|>x", "Ab" * 500, "", None]
    for r in bpe.round_trip(documents(spark, texts), path).collect():
        ids = theirs.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == theirs.decode(ids, skip_special_tokens=False)
    assert bpe.tokenize(odd, path).count() == odd.count()


def test_toxic_documents_are_told_from_held_out_labels(spark, odd):
    # "Vileword" stands for an insult; it is made up for the test.
    texts = [prose(i, 60) + (" vileword, " if i % 4 == 0 else " ") + prose(i + 900, 60) for i in range(400)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (2, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scores = {r.doc_id: r.s for r in docs.where("doc_id >= 300").select("doc_id", model.score("text").alias("s")).collect()}
    right = sum((s >= 0.3) == (i % 4 == 0) for i, s in scores.items())
    assert right >= 0.95 * len(scores)
    assert odd.select(model.score("text").alias("s")).where("s BETWEEN 0 AND 1").count() == odd.count()
    empty = toxicity.fit(docs.limit(0), labels)
    assert docs.select(empty.score("text").alias("s")).where("s BETWEEN 0 AND 1").count() == 400


def test_a_toxic_stretch_counts_the_same_wherever_it_stands():
    # Made-up words stand for insults.
    vile = [f"{w}word" for w in ("vile", "foul", "nasty", "crude")]
    known = toxicity.Dictionaries(b"".join(toxicity._code(w) for w in vile), b"")
    margins = {toxicity.margin(" ".join([prose(3, k), prose(1, 40), *vile, prose(2, 40)]), known) for k in range(20)}
    assert len(margins) == 1 and margins.pop() > 0


def test_toxic_terms_of_rare_languages_count_and_their_first_letters_do_not(spark):
    # Made up for the test: "vileword" and a run of Chinese letters stand for insults.
    han = "".join(map(chr, range(0x4E00, 0x4E80)))
    rng = random.Random(8)
    texts = [f"{prose(i, 60)} {'vileword' if i % 2 else 'vilest'} {prose(i + 900, 60)}" for i in range(900)]
    texts += ["".join(rng.choices(han, k=90)) + ("龍龜靈鬱" if i % 2 else "") + "".join(rng.choices(han, k=90)) for i in range(60)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(len(texts))], "doc_id long, toxic int")
    model = toxicity.fit(documents(spark, texts), labels)
    assert {"vileword", "龍龜", "龜靈", "靈鬱"} <= model.known.marks
    filler = "".join(han[:40])
    assert toxicity.margin(f"{filler}龍龜靈鬱{filler}", model.known) > toxicity.margin(filler * 2, model.known)
    assert toxicity.marked(["vileword", "vile"], model.known.marks) == ["vileword", "vile"] and "vile" not in model.known.marks


def test_nearest_codes_match_a_full_scan(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, rng.normal(size=40).tolist()) for i in range(300)] + [(300, None), (None, [1.0] * 40), (301, [0.5, None])]
    vectors += [(400 + i, [1.0] * 40) for i in range(20)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    got = hamming.nearest_codes(df, df.where("vec_id % 50 = 0"), 5, block_rows=16, pack_rows=3).collect()
    codes = {i: [x is not None and x > 0 for x in v] + [False] * (40 - len(v)) for i, v in vectors if i is not None and v is not None}
    for q in (i for i in codes if i % 50 == 0):
        near = sorted((sum(a != b for a, b in zip(codes[q], codes[i], strict=True)), i) for i in codes if i != q)[:5]
        assert sorted((r.rank, r.distance, r.neighbour_id) for r in got if r.query_id == q) == [(k + 1, d, i) for k, (d, i) in enumerate(near)]
    assert hamming.nearest_codes(df.limit(0), df, 5).count() == 0


PAGE = '<html><head><title>t</title></head><body><nav><ul><li><a href="/a">Menu</a></li></ul></nav>{ad}<article><h1>{h}</h1>{ps}</article><div class="comments"><p>me too</p></div><footer>&copy; x</footer>'


def test_main_text_leaves_out_what_surrounds_it(spark):
    pages, want = [], {}
    for i in range(30):
        ps = [f"Part <b>{k}</b> of  {i} &amp; more" for k in range(i % 4)]
        ad = '<div class="ad">Buy</div>' if i % 3 else ""
        pages.append((i, f"http://h{i % 2}.example/{i}", PAGE.format(ad=ad, h=f"Title {i}", ps="".join(f"<p>{p}</p>" for p in ps))))
        want[i] = " ".join([f"Title {i}", *(f"Part {k} of {i} & more" for k in range(i % 4))])
    pages += [(90, None, None), (91, "x", ""), (92, "http://h9.example", "plain <i>te</i>xt"), (93, None, "<p>a<p>b<script>x</script>")]
    want |= {90: "", 91: "", 92: "plain text", 93: "a b"}
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in wrappers.main_texts(df).collect()} == want
    assert wrappers.main_texts(df.limit(0)).count() == 0


def test_archives_give_back_their_payloads(spark, tmp_path):
    long = "é" * 600
    pages = [(1, "http://a/ b\n", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", long), (2, None, long)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_archives(df, str(tmp_path / "w"), file_bytes=1500)
    rows = warc.read_records(index, str(tmp_path / "w")).collect()
    assert len(rows) == len(pages)
    for r in rows:
        html = next((h or "") for i, _, h in pages if i == r.page_id).encode()
        assert (r.payload_bytes, r.payload_digest) == (len(html), hashlib.sha1(html).hexdigest())
        assert r.refers_to == (2 if r.page_id in (1, None) else None)
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == html
    some = warc.read_records(index.where("page_id = 3"), str(tmp_path / "w")).collect()
    assert [bytes(r.payload) for r in some] == [b"short"]


def test_thin_sources_get_their_share_of_many_shards(spark):
    rows = [(i, "word " * 6, "thin") for i in range(100)] + [(1000 + i, "word " * 300, "thick") for i in range(400)]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, source string, mix int")
    taken = mixing.mix(docs, shard_words=2000).groupBy("source").agg({"mix_1.taken": "sum", "mix_1.target": "max"}).collect()
    for _, words, target in [tuple(r) if r[1] == int(r[1]) else (r[0], r[2], r[1]) for r in taken]:
        assert abs(words - target) <= 32
    assert mixing.mixed_texts(docs).columns == docs.columns


def test_large_page_ids_are_kept_in_archives(spark, tmp_path):
    first = (1 << 60) + 1
    rows = [(first + k, None, "x" * 1000) for k in range(3)] + [(None, None, ""), (5, None, "")]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    found = {(r.page_id, r.record_type, r.refers_to) for r in warc.read_records(index, str(tmp_path / "w")).collect()}
    assert found == {(first, "revisit", first + 2), (first + 1, "revisit", first + 2), (first + 2, "response", None), (None, "response", None), (5, "response", None)}


def test_pages_with_and_without_an_article_share_a_host(spark):
    def page(n, article):
        text = f"<h1>Title {n}</h1><p>{prose(n, 30)}</p>"
        inner = f"<article>{text}</article><p>Other news</p>" if article else f"<div class='text'>{text}</div>"
        return f"<html><body><nav><a>Menu</a></nav>{inner}<footer>End</footer></body></html>"

    rows = [(n, "http://one.example/", page(n, n % 2)) for n in range(8)]
    got = wrappers.main_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {n: f"Title {n} {prose(n, 30)}" for n in range(8)}


def test_shared_passages_leave_no_seeds_or_shuffle_setting_behind(spark, monkeypatch):
    made = []
    monkeypatch.setattr(passages, "scratch_path", lambda s, name: made.append(f"{tempfile.mkdtemp(prefix='run-')}/{name}") or made[-1])
    shared = " ".join(f"word{i}é" for i in range(80))  # made up for the test
    docs = spark.createDataFrame([(1, f"one {shared}"), (2, f"{shared} two"), (3, None)], "doc_id long, text string")
    (found,) = passages.shared_passages(docs).collect()
    assert {found.doc_id, found.other_doc_id} == {1, 2}
    assert found.stop_word - found.start_word == 80
    assert [os.path.exists(p) for p in made] == [False, True]
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"
