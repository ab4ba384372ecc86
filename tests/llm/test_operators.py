"""The text operators against brute-force versions, exact round trips and odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logscope.llm import language, neighbours, packing, pieces, pii, quality, repeats, resampling, simhash, texts as text_columns, token_files
from logscope.llm.chunks import ByteEncoder
from logscope.llm.grams import bounded_ids, byte_grams, log_ratios

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, chunk string, `group` int, hashes string"


def _path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up texts: shared passages, copies, near copies, odd white space, empty, null and very long ones."""
    rng = random.Random(4)
    words = [f"{a}{b}" for a in "bcdfgé" for b in ("a", "on", "ir", "ÉL", "u.")]
    line = lambda n: " ".join(rng.choices(words, k=n))
    passage, copied = line(20), line(60)
    out = [line(rng.randint(0, 50)) + f" {passage}\n" + line(rng.randint(0, 30)) for _ in range(12)]
    out += [copied, copied, copied + " more", None, None, "", " \n\t ", "one", passage, line(30_000), "a  b\n\n c ▁ \x00 　x"]
    out += ["write to ann.lee@mail.example or +1 (555) 010-9999, 10.0.0.1 and 4111 1111 1111 1111"]
    return [(i, t, "en", "x", 1, "y") for i, t in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark, texts):
    """The same with repeated rows and rows without an id."""
    return spark.createDataFrame([*texts, texts[3], texts[3], (None, "a b c", None, None, None, None), (None, None, None, None, None, None)], SCHEMA)


def test_repeats_equal_brute_force(docs, texts):
    words = {r[0]: WORD.findall(r[1] or "") for r in texts}
    first: dict = {}
    for i, w in words.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    got = {r.doc_id: r for r in repeats.remove_repeats(docs, chunk_bytes=20_000).collect()}
    assert len(got) == len(texts)
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(13)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].text == " ".join(x for k, x in enumerate(w) if k not in gone)
        assert {k for s in got[i].removed for k in range(s.first, s.last + 1)} == gone
        assert all(a.last + 1 < b.first for a, b in zip(got[i].removed, got[i].removed[1:], strict=False))


def test_near_duplicates_equal_brute_force(docs, texts):
    prints = {r[0]: simhash.fingerprint(r[1] or "", 4) % 2**64 for r in texts}
    parent = {i: i for i in prints}

    def root(i):
        return i if parent[i] == i else root(parent[i])
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                parent[max(root(a), root(b))] = min(root(a), root(b))
    assert {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()} == {(i, root(i)) for i in prints}


def test_one_row_of_each_near_duplicate_group_stays(spark):
    rng = random.Random(6)
    a, b, c, d = (" ".join(rng.choices("abcdefghijklmnop", k=80)) for _ in range(4))
    rows = [(1, a), (1, b), (1, b), (2, a), (3, d), (None, a), (None, c), (None, c.upper()), (None, d)]
    kept = corpus_pipeline.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert Counter((r.doc_id, r.text.lower()) for r in kept) == Counter([(1, a), (1, b), (3, d), (None, c)])


def test_crowded_prints_keep_their_links(spark):
    rng = np.random.default_rng(3)
    values = [int(rng.integers(0, 2**62)) for _ in range(12)]
    for value in values[:6]:
        for _ in range(25):
            value ^= sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 6), replace=False))
            values.append(value)

    def groups(links):
        of = {v: {v} for v in values}
        for a, b in links:
            if of[a] is not of[b]:
                of[a] |= of[b]
                for v in of[b]:
                    of[v] = of[a]
        return {frozenset(g) for g in of.values()}
    want = groups((a, b) for a in values for b in values if (a ^ b).bit_count() <= 4)
    frame = spark.createDataFrame([(v,) for v in set(values)], "print long")
    for crowd in (10_000, 8):
        assert groups(map(tuple, simhash.close_links(frame, 4, crowd).collect())) == want


def test_pieces_round_trip(docs, texts):
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=_path(pieces.MODEL))
    got = {r.doc_id: (r.ids, r.decoded) for r in pieces.encode(docs, _path(pieces.MODEL)).collect()}
    assert got == {r[0]: (ids := model.encode(r[1] or ""), model.decode(ids)) for r in texts}


def test_byte_encoder_equals_tokenizer():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(_path("byte_bpe_50k.json"))
    rng = random.Random(1)
    parts = ["a", "the", "é", " ", "  ", "\n", "\t", "'s", "12", ".", "!!", "　", "\x85", "\xa0", "\x1c", "漢字", "\x00"]
    made = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3_000)]
    with open(_path(packing.RANKS), "rb") as file:
        encoder = ByteEncoder(file.read())
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.texts(made)] == [e.ids for e in tokenizer.encode_batch(made, add_special_tokens=False)]


def test_packing_places_each_token_once(odd):
    rows = packing.pack(odd.where("doc_id is not null").dropDuplicates(["doc_id"]), _path(packing.RANKS), group_bytes=50_000).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
        assert len(r.ids) == r.length and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    for pieces_of, at in ((by_doc, "start"), (by_sequence, "offset")):
        for group in pieces_of.values():
            end = 0
            for r in sorted(group, key=lambda r: r[at]):
                assert r[at] == end
                end += r.length
            assert end == group[0].doc_tokens if at == "start" else end == 2048 or end & (end - 1) == 0
    assert len(by_doc) == odd.where("doc_id is not null").select("doc_id").distinct().count()


def test_first_fit_decreasing_equals_a_plain_search():
    rng = random.Random(2)
    sizes = [rng.randint(1, 100) for _ in range(300)]
    plain: list[list[int]] = []
    for i in sorted(range(300), key=lambda i: (-sizes[i], i)):
        fit = next((b for b in plain if sum(sizes[j] for j in b) + sizes[i] <= 100), None)
        plain.append([i]) if fit is None else fit.append(i)
    assert packing.first_fit_decreasing(sizes, 100) == plain


def test_quality_measures_equal_brute_force(docs, texts, spark):
    got = {r.doc_id: r for r in quality.judge(docs, spark.createDataFrame([(0,), (1,)], "doc_id long")).collect()}
    for i, text, *_ in texts:
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert tuple(got[i][1:6]) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert got[i].base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_models_tell_labelled_documents_apart(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("coalesce(toxic, 0) = 0")
    # The models learn from even ids only; the share that they get right is taken over odd ones.
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known, held = labels.where("doc_id % 2 = 0 and quality = 1").select("doc_id"), labels.where("doc_id % 2 = 1")
    for verdicts in (quality.judge(docs, known), resampling.resample(docs, known, 0.86)):
        right = verdicts.join(held, "doc_id").groupBy("quality").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).collect()
        assert all(share > 0.9 for _, share in right), right


def test_target_ids_are_bounded_and_texts_stay_in_place(spark, docs):
    ids = spark.range(20_000).selectExpr("id % 10000 as doc_id")
    assert bounded_ids(ids, 10_000).count() == 10_000
    assert 900 < bounded_ids(ids, 1_000).count() < 1_100
    once, twice = (log_ratios(docs, spark.createDataFrame([(i,) for i in of], "doc_id long"), byte_grams, 1 << 16) for of in ([0, 1], [0, 1, 1, 0]))
    assert np.array_equal(once, twice) and once.any()


def test_kth_largest_is_exact(spark):
    values = [float((i * 7919) % 1000) for i in range(5_000)]
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    assert [resampling.kth_largest(frame, "v", k, few=50) for k in (1, 700, 5_000)] == [sorted(values)[-k] for k in (1, 700, 5_000)]


def test_patterns_equal_their_definition():
    forms = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    rng = random.Random(2)
    parts = ["a", "b.", "@", "a@b.c", ".c", "-", "+1", "4111 1111 1111 1111", "1.2.3.4", "255", ".", "0", " ", "(", "é", "+49 30 1234567", "%"]

    def right(kind, match):
        digits = re.sub("[^0-9]", "", match)
        luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return (True, kind == 1 and all(int(x) < 256 for x in match.split(".")), 14 <= len(digits) <= 19 and luhn, 10 <= len(digits) <= 15)[kind]
    for _ in range(5_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        want = sorted((m.start(), k, m.end()) for k, form in enumerate(forms) for m in re.finditer(form, text) if right(k, m[0]))
        assert pii.pattern_spans(text) == want


def test_tagger_finds_held_out_spans(spark, small_dir):
    docs = spark.read.parquet(os.path.join(os.path.dirname(small_dir), "sf0.1", "documents.parquet"))
    tagger = pii.train_tagger(docs.where("doc_id % 2 = 0"))
    held = [r.text for r in docs.where("doc_id % 2 = 1").where(F.col("text").rlike("@|[0-9][.]")).select("text").collect()]
    want, got = [set(pii.pattern_spans(t)) for t in held], map(set, pii.tagged_spans(tagger, held))
    both = [(len(a & b), len(b)) for a, b in zip(want, got, strict=True)]
    assert sum(a for a, _ in both) > 0.6 * sum(map(len, want)) and sum(a for a, _ in both) > 0.8 * sum(b for _, b in both)


def test_training_does_not_depend_on_the_split(spark):
    rows = [(i, f"call {i} at 10.0.{i}.1 or write to p{i}@mail.example") for i in range(300)]  # made up for the test
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one, other = (pii.train_tagger(docs.repartition(n, "text"), 200) for n in (2, 7))
    assert all((one.weights[k] == other.weights[k]).all() for k in one.weights)
    assert pii.train_tagger(docs.where("doc_id < 0")) is None


def test_rare_personal_data_still_trains_a_tagger(spark):
    rows = [(i, f"room {i} is open" + f", write to ann{i}@mail.example" * (i % 100 == 0)) for i in range(3_000)]  # made up for the test
    tagger = pii.train_tagger(spark.createDataFrame(rows, "doc_id long, text string"), 40)
    text = "room 7 is open, write to bob@mail.example"
    assert tagger and any(text[a:b].strip() == "bob@mail.example" for a, _, b in pii.tagged_spans(tagger, [text])[0])


def test_personal_data_is_replaced():
    text = "ask ann.lee@mail.example, now"  # made up for the test
    assert pii.redacted(text, pii.pattern_spans(text)) == "ask [EMAIL], now"


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((900, 16)).astype(np.float32)
    vectors[100:130] = vectors[7]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (None, [1.0] * 16, 1), rows[0]]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, `row` int")
    got = {(r.query_id, r["rank"]): r.vec_id for r in neighbours.nearest(frame, frame.where("vec_id % 100 = 0")).collect()}
    exact = vectors.astype(float)
    for q in range(0, 900, 100):
        far = np.sqrt(((exact - exact[q])**2).sum(axis=1))
        far[q] = np.inf
        assert [got[q, k] for k in range(1, 11)] == np.lexsort((np.arange(900), far))[:10].tolist()


def test_vectors_of_each_length_have_neighbours(spark):
    rng = np.random.default_rng(9)
    rows = [(i, rng.standard_normal(8 if i % 10 else 5).tolist()) for i in range(200)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r.query_id, r["rank"]): r.vec_id for r in neighbours.nearest(frame, frame.where("vec_id < 20"), 3).collect()}
    want = {}
    for q, vector in rows[:20]:
        far = sorted((float(np.linalg.norm(np.subtract(v, vector))), i) for i, v in rows if i != q and len(v) == len(vector))
        want |= {(q, k + 1): i for k, (_, i) in enumerate(far[:3])}
    assert got == want


def test_token_counts_stitch_blocks(spark, monkeypatch):
    monkeypatch.setattr(token_files, "RUN", 3)
    rng, rows, want = np.random.default_rng(1), [], set()
    for f in range(20):
        ids = rng.integers(0, 4, rng.integers(0, 60)).astype("<u2")
        rows += [(str(f), i, p.tobytes()) for i, p in enumerate(np.split(ids, np.sort(rng.integers(0, len(ids) + 1, 12))))]
        stops = [*np.flatnonzero(ids == 3).tolist(), len(ids)]
        starts = [0, *(s + 1 for s in stops[:-1])]
        want |= {(str(f), n, a, b - a, b < len(ids)) for n, (a, b) in enumerate(zip(starts, stops, strict=True)) if b < len(ids) or a < b}
    got = token_files.token_counts(spark.createDataFrame(rows, "file string, block long, data binary"), 3).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)


def test_token_files_are_read_in_ranges(spark):
    folder, rng, want = tempfile.mkdtemp(prefix="logscope-tokens-"), np.random.default_rng(2), set()
    for f in range(5):
        ids = np.append(rng.integers(0, 9, 700 * f), 9 if f % 2 else 3).astype("<u2")  # 9 ends a document
        ids[rng.integers(0, len(ids), 12)] = 9
        ids.tofile(f"{folder}/{f}.bin")
        stops = np.flatnonzero(ids == 9).tolist()
        starts = [0, *(s + 1 for s in stops)]
        want |= {(f"{f}.bin", n, a, b - a, True) for n, (a, b) in enumerate(zip(starts, stops, strict=False))}
        want |= {(f"{f}.bin", len(stops), starts[-1], len(ids) - starts[-1], False)} if starts[-1] < len(ids) else set()
    blocks = token_files.read_blocks(spark, folder, 64)
    assert "content" not in blocks._jdf.queryExecution().optimizedPlan().toString().split("Relation")[0]
    got = token_files.token_counts(blocks, 9).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)


def test_languages_of_held_out_pages(spark, small_dir):
    pages, docs = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("pages", "documents"))
    told = F.regexp_extract("html", 'lang="(..)"', 1).alias("told")
    bare = pages.withColumn("html", F.regexp_replace("html", 'lang=".."', ""))  # the answer is taken out of the page
    right = language.identify(bare, docs).join(pages.select("page_id", told), "page_id").agg(F.avg((F.col("lang") == F.col("told")).cast("int"))).first()[0]
    assert right > 0.95
    empty = spark.createDataFrame([(1, None, None)], "page_id long, url string, html string")
    assert language.identify(empty, docs).count() == 1
    assert language.identify(empty, docs.limit(0)).first().lang is None


def test_pages_of_open_tags_are_read_in_linear_time():
    old = re.compile(rb"<(script|style|nav|footer)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.IGNORECASE | re.DOTALL)
    rng = random.Random(3)
    pieces = [b"<nav>", b"</nav >", b"<NAV a>", b"<!--", b"-->", b"<", b">", b"a", b" b ", b"<p>", b"</p>", b"<script", b"</script>", b"<navy>", b"<!-->"]
    for _ in range(3_000):
        page = b"".join(rng.choices(pieces, k=rng.randrange(14)))
        assert language.visible(page) == old.sub(b" ", page), page
    for part in (b"<!-- a ", b"<nav> a ", b"<", b"<nav <!-- "):
        begin = time.process_time()
        language.visible(part * ((1 << 20) // len(part)))
        assert time.process_time() - begin < 2


def test_language_is_declared_anywhere_in_the_html_tag(spark, small_dir):
    pages, docs = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("pages", "documents"))
    late = pages.withColumn("html", F.regexp_replace("html", "<html", f"<html data-x='{'y' * 3_000}'"))
    judged = lambda p: {r.page_id: (r.lang, round(r.probability, 9)) for r in language.identify(p, docs).collect()}
    assert judged(late) == judged(pages) != judged(pages.withColumn("html", F.regexp_replace("html", "<html[^>]*", "<html")))


def test_every_language_is_told_apart(spark, monkeypatch):
    rng = random.Random(8)
    words = [["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(20)] for _ in range(70)]  # 70 made-up languages
    line = lambda k: " ".join(rng.choices(words[k], k=60))
    docs = spark.createDataFrame([(line(k), f"L{k}") for k in range(70) for _ in range(1 + (k < 66))], "text string, lang string")
    pages = spark.createDataFrame([(k, f"http://h{k}.example/", f"<p>{line(k)}</p>") for k in range(70)], "page_id long, url string, html string")
    whole = {r.page_id: tuple(r) for r in language.identify(pages, docs).collect()}
    assert {k: r[1] for k, r in whole.items()} == {k: f"l{k}" for k in range(70)}
    monkeypatch.setattr(language, "BLOCK", 30)
    assert {r.page_id: tuple(r) for r in language.identify(pages, docs).collect()} == whole


def test_busy_and_rare_hosts_get_their_value(spark):
    rows = spark.range(6_000).selectExpr("id", "if(id < 3000, 'busy', concat('h', id)) as host")
    table = rows.groupBy("host").agg(F.count("*").alias("pages"), F.min("id").alias("first"))
    got = text_columns.look_up(rows, table, "host", "first", "id", 6_000)
    assert {r["id"]: r["first"] for r in got.collect()} == {i: 0 if i < 3_000 else i for i in range(6_000)}
    assert got.count() == 6_000


def _operators(spark):
    none = spark.createDataFrame([], "doc_id long")
    return {
        "repeats": repeats.remove_repeats, "near duplicates": simhash.near_duplicates,
        "pieces": lambda d: pieces.encode(d, _path(pieces.MODEL)), "personal data": lambda d: pii.find_personal_data(d, pii.train_tagger(d)),
        "quality": lambda d: quality.judge(d, none), "resampling": lambda d: resampling.resample(d, none, 0.5)}


def test_odd_rows_each_get_a_row(spark, odd):
    want = Counter(r[0] for r in odd.select("doc_id").collect())
    for name, operator in _operators(spark).items():
        assert Counter(r[0] for r in operator(odd).select("doc_id").collect()) == want, name


def test_empty_tables_give_empty_results(spark, odd):
    for name, operator in _operators(spark).items():
        assert operator(odd.limit(0)).count() == 0, name
    assert packing.pack(odd.limit(0), _path(packing.RANKS)).count() == 0
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(none, none).count() == 0
    assert token_files.token_counts(spark.createDataFrame([], "file string, block long, data binary"), 1).count() == 0


def test_digests_of_queries(spark, small_dir):
    row = pieces.piece_round_trip(spark, small_dir).orderBy("doc_id").first()
    text = spark.read.parquet(f"{small_dir}/documents.parquet").where(F.col("doc_id") == row.doc_id).first().text
    assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_stages_keep_columns_of_any_name(spark, odd):
    names = ["place", "mark", "copy", "carried", "source url", "key", "row", "root", "kept"]
    docs = odd.select("doc_id", "text", *[F.concat(F.lit(f"{n} of "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))).alias(n) for n in names])
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    labels = tempfile.mkdtemp(prefix="logscope-stages-")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{labels}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, labels)
        assert got.columns == docs.columns, name
        rows = got.collect()
        assert rows, name
        for r in rows:
            assert [r[n] for n in names] == [f"{n} of {'none' if r.doc_id is None else r.doc_id}" for n in names], name
    assert corpus_pipeline.packed_sequences(spark, docs, labels).count() >= docs.count()
