"""URL rules, quality rules, toxicity, surrogates and mixing on small rows made up for the tests."""

from __future__ import annotations

import random
import math
import re
from collections import Counter

from pyspark.sql import functions as F

from arrivals_mart.llm import mixing, quality, surrogates, toxicity, url_rules


def test_url_rules_equal_a_plain_search(spark):
    draw = random.Random(2)
    hosts = ["com", "example.com", "www.example.com", "a.www.example.com", "badexample.com", "net", "x.net", "network", ""]
    paths = ["", "/", "/en", "/en/", "/en/a", "/es/b", "/e"]
    rules = [(h, p, draw.choice(["allow", "block"])) for h in hosts[:6] for p in draw.sample(paths[1:5], 2)]
    urls = [f"http://{h.upper()}{p}{end}" for h in hosts for p in paths for end in ("", "?q=/en/", "#x")] + [None, "", "no scheme/en/"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    table = spark.createDataFrame([*rules, (None, "/", "block")], "host string, path string, verdict string")
    for r in url_rules.judge_urls(pages, table, default="none").collect():
        m = re.match(r"([^/?#]*)([^?#]*)", (urls[r.page_id] or "").partition("://")[2])
        host, path = m[1].lower(), m[2]
        fits = [(len(h + p), h, p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        expected = (max(fits)[1] + max(fits)[2], max(fits)[3]) if fits else (None, "none")
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *expected)
    assert url_rules.judge_urls(pages, table.limit(0)).where("rule is null").count() == len(urls)
    assert url_rules.judge_urls(pages.limit(0), table).count() == 0


def test_quality_counts_and_adaptive_limits(spark, odd_docs, no_docs):
    draw = random.Random(4)
    texts = [" ".join(draw.choices("abcdefgh", k=draw.randint(3, 60))) + "\nx y\nx y" for _ in range(60)]
    texts += [" ".join(f"w{draw.random()}" for _ in range(80)) for _ in range(60)]
    texts += [" ".join(f"w{draw.random()}***" for _ in range(80)) for _ in range(5)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    for r in quality.judge_quality(docs).collect():
        words = texts[r.doc_id].split()
        seen = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(repeated))
        assert r.base_failed == (len(words) < 50 or len(repeated) > len(words) / 2)
        assert r.kept or r.doc_id < 60 or r.doc_id >= 120
        assert not r.kept or r.doc_id < 120
    assert quality.judge_quality(odd_docs).count() == odd_docs.count()
    assert quality.judge_quality(no_docs).count() == 0


def test_toxicity_learns_words_and_handles_odd_rows(spark, odd_docs, no_docs):
    draw = random.Random(6)
    plain = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(300)]
    rows = [(i, " ".join([*draw.choices(plain, k=80), *(["zorkish", "vlimpers"] if i % 5 == 0 else [])])) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic")).where("doc_id < 400")
    held_out = toxicity.score_toxicity(docs, labels).where("doc_id >= 400").collect()
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in held_out) >= 195 and all(0 <= r.score <= 1 for r in held_out)
    assert toxicity.score_toxicity(odd_docs, labels.limit(0)).where("score = 0").count() == odd_docs.count()
    assert toxicity.drop_toxic(odd_docs, labels.limit(0)).collect() == odd_docs.collect()
    assert toxicity.score_toxicity(no_docs, labels).count() == 0


def test_surrogates_keep_kind_format_and_identity(spark, odd_docs, no_docs):
    texts = [
        "Mail Ann.Lee@Mail.org or ANN.LEE@MAIL.ORG, call +1 (555) 123-4567.",
        "Mr. John Smith met Mrs. Smith; card 4111 1111 1111 1111 or 4111111111111111.",
        "Госпожа Анна Петрова at 192.168.10.20",
        "version 3.5 of 12 May 2020",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "key").collect()}
    mails = re.findall(r"\S+@[\w.]+\w", new[0])
    assert mails[0].upper() == mails[1] and re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}\.$", new[0]) and "123-4567" not in new[0]
    family = re.match(r"Mr\. \w+n (\w+) met Mrs\. (\w+); card ([\d ]{19}) or (\d{16})\.$", new[1])
    assert family[1] == family[2] != "Smith" and family[3].replace(" ", "") == family[4]
    digits = [int(d) for d in reversed(family[4])]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert re.match(r"Госпожа [А-я]+лия [А-я]+ at 10\.", new[2]) and new[3] == texts[3]
    ips = spark.range(5000).select(F.lit("address").alias("kind"), F.concat_ws(".", F.lit("10.0"), (F.col("id") / 250).cast("int"), F.col("id") % 250).alias("value"))
    registry = surrogates.build_registry(ips, "key")
    assert registry.select("surrogate").distinct().count() == 5000
    assert registry.join(ips.withColumnRenamed("value", "surrogate"), "surrogate").count() == 0
    same = surrogates.replace_personal_data(odd_docs, "key")
    assert same.columns == [*odd_docs.columns, "_n_replaced"] and same.drop("_n_replaced").exceptAll(odd_docs).count() == 0
    assert surrogates.replace_personal_data(no_docs, "key").count() == 0


def test_each_kind_of_personal_data_is_found_alone(spark):
    # Made up for the test.
    alone = [
        "ann@mail.org",
        "ab1cd2ef" * 4,
        "10.2.3.4",
        "123-45-6789",
        "555 123 4567",
        "+49 30 12 34 56",
        "41 11 11 11 11 11 11 11",
        "Mr Smith",
    ]
    docs = spark.createDataFrame([(i, f"so {t} it is") for i, t in enumerate(alone)], "doc_id long, text string")
    for r in surrogates.replace_personal_data(docs, "key").collect():
        assert r.n_replaced == 1 and alone[r.doc_id] not in r.text


def test_telephone_numbers_keep_their_country_code(spark):
    numbers = ["+49 30 12 34 56", "+4930123456", "+1 (555) 123-4567", "+420 123 456 789"]  # Made up for the test.
    docs = spark.createDataFrame([(i, f"call {n} now") for i, n in enumerate(numbers)], "doc_id long, text string")
    new = [r.text for r in surrogates.replace_personal_data(docs, "key").orderBy("doc_id").collect()]
    for text, number, code in zip(new, numbers, ("+49", "+49", "+1", "+420"), strict=True):
        assert text.startswith(f"call {code}") and number not in text
        assert re.sub(r"\d", "0", text) == re.sub(r"\d", "0", f"call {number} now")
    assert re.sub(r"\D", "", new[0]) == re.sub(r"\D", "", new[1])


def test_surrogates_go_on_where_numbers_set_aside_are_used_up(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "USED_UP", 0)
    numbers = spark.range(2000).select(F.lit("social").alias("kind"), F.lpad(F.col("id").cast("string"), 9, "0").alias("value"))
    registry = surrogates.build_registry(numbers, "key")
    assert registry.select("surrogate").distinct().count() == 2000
    assert registry.where("surrogate NOT LIKE '9%'").count() > 1000


def test_long_secrets_are_replaced_whole(spark):
    secrets = ["0a1b2c3d" * n for n in (16, 17, 50)]  # Made up for the test.
    docs = spark.createDataFrame([(i, f"key {s}.") for i, s in enumerate(secrets)], "doc_id long, text string")
    for r in surrogates.replace_personal_data(docs, "key").collect():
        new = re.fullmatch(r"key ([0-9a-f]+)\.", r.text)[1]
        assert len(new) == len(secrets[r.doc_id]) and "0a1b2c3d" not in new and new[:64] not in new[64:]


def test_whole_names_and_their_later_mentions_are_replaced(spark):
    # Made up for the test.
    texts = [
        "Mrs Anna Maria Schmidt came. Then Anna left, and SCHMIDT's car too.",
        "Mr McDonald met Mr O'Brien; O’Brien and McDonald agreed.",
        "Mr J. R. Smith-Jones and Frau Ursula von der Leyen: Smith-Jones said that Leyen smiled.",
        "Mr Anna wrote to Mr John Schmidt. John Schmidt didn't answer. A smith did.",
        "Smith stays where nobody is called so.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    new = [rows[i].text for i in range(len(texts))]
    first = re.fullmatch(r"Mrs (\w+) (\w+) (\w+) came\. Then (\w+) left, and (\w+)'s car too\.", new[0])
    assert first[1] == first[4] and first[3].upper() == first[5] and not re.search("(?i)anna|maria|schmidt", new[0])
    second = re.fullmatch(r"Mr (\w+) met Mr (\w+); (\w+) and (\w+) agreed\.", new[1])
    assert second[1] == second[4] and second[2] == second[3] and not re.search("Donald|Brien", new[1])
    third = re.fullmatch(r"Mr \w+ \w+ (\w+) and Frau \w+ von der (\w+): (\w+) said that (\w+) smiled\.", new[2])
    assert third[1] == third[3] and third[2] == third[4] and not re.search("Smith|Jones|Ursula|Leyen", new[2])
    fourth = re.fullmatch(r"Mr (\w+) wrote to Mr (\w+) (\w+)\. (\w+) (\w+) didn't answer\. A smith did\.", new[3])
    assert fourth[1] == first[1] and fourth[3] == first[3] and (fourth[2], fourth[3]) == (fourth[4], fourth[5])
    assert new[4] == texts[4] and [rows[i].n_replaced for i in range(5)] == [3, 4, 4, 4, 0]


def test_mixing_meets_the_repetition_limit_and_budgets(spark, odd_docs, no_docs):
    rows = [(i, "w " * 9 + str(i), "big" if i < 3000 else "small" if i < 3800 else None) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, target_entropy=None, most_repeats=2.5)
    drawn = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert drawn["big"] == 3000 and abs(drawn[None] - 500) <= 1
    exponent = 1 - 0.33837  # 2.5 = 15 ** (1 - exponent)
    assert abs(drawn["small"] - 800 * 3.75 ** (1 - exponent)) <= 3
    assert mixed.select("doc_id").distinct().count() == 4000
    early = {r.source: r["count"] for r in mixed.where("place < 0.5").groupBy("source").count().collect()}
    assert all(abs(early[s] / drawn[s] - 0.5) < 0.1 for s in drawn)
    entropy = mixing.find_exponent(spark.createDataFrame([("a", 9000), ("b", 900), ("c", 90)], "source string, n long"), 0.9, 1e9)
    weights = [n**entropy for n in (9000, 900, 90)]
    shares = [w / sum(weights) for w in weights]
    assert abs(-sum(p * math.log(p) for p in shares) / math.log(3) - 0.9) < 1e-4
    # Texts without spaces count by their bytes.
    han = spark.createDataFrame([(i, "文" * 400, "han") for i in range(50)] + [(i, "word " * 240, "en") for i in range(50)], docs.schema)
    assert {r["count"] for r in mixing.mix_sources(han, None, 2.0).groupBy("source").count().collect()} == {50}
    clashing = odd_docs.withColumns({c: F.lit("x") for c in ("_passes", "_source", "_stop", "_whole", "_new", "_between", "_own")})
    assert mixing.mix_sources(clashing).columns[:-2] == clashing.columns
    assert surrogates.replace_personal_data(clashing, "key").columns[:-1] == clashing.columns
    assert mixing.mix_sources(odd_docs).select("doc_id").distinct().count() == odd_docs.select("doc_id").distinct().count()
    assert mixing.mix_sources(odd_docs).columns == [*odd_docs.columns, "pass", "_place"]
    assert mixing.mix_sources(no_docs).count() == 0
