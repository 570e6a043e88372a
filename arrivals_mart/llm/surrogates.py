"""Replacement of personal data by keyed surrogates of the same kind.

Found are e-mail addresses, telephone and card numbers, social security numbers, IPv4 addresses, long
hexadecimal secrets, and names after a form of address. Parts of such a name are also found where
they stand alone in the same text. A value gets the same surrogate wherever it occurs in the corpus,
in whatever format or case. A registry of all distinct values checks that
no two share a surrogate and that no surrogate is another real value; those that do draw again.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrivals_mart.llm.text import free_name
from arrivals_mart.workspace import checkpoint_root

MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа")
_TITLE = "(?:" + "|".join(sorted(MALE_TITLES + FEMALE_TITLES, key=len, reverse=True)) + r")\.?"
_WORD = r"(?:\p{L}['’])?\p{Lu}[\p{L}\p{M}]+"
# One part of a name, such as McDonald, O'Brien or Smith-Jones, but not the next person's title.
_PART = rf"(?!{_TITLE} ){_WORD}(?:['’-]{_WORD})*"
# What may stand before a part: initials, and words such as "van der".
_BEFORE = r"(?:(?:\p{Lu}(?:\.-?\p{Lu})*\.?|v[ao]n(?: de[mnr])?|de(?: l[ao]s?)?|del|della|di|da|dos|du|bin|ibn) )*"
_NAME = rf"(?<!\p{{L}}){_TITLE} (?:zu[mr]? |vom |von und zu )?{_BEFORE}{_PART}(?: {_BEFORE}{_PART})*"
PATTERN = "|".join(
    (
        r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",  # e-mail
        r"(?<![\p{L}\p{N}])[0-9a-fA-F]{32,}+(?![\p{L}\p{N}])",  # secret
        r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",  # IPv4 address
        r"(?<![\p{L}\d])\d{3}-\d{2}-\d{4}(?!\d)",  # social security number
        r"(?<![\p{L}\d])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3}[ .-]?\d{4}(?!\d)",  # telephone
        r"(?<![\p{L}\d])\+\d{1,3}(?:[ .-]?\d{2,4}){3,5}(?!\d)",  # telephone, other countries
        r"(?<![\p{L}\d])\d(?:[ -]?\d){12,18}(?!\d)",  # card
        _NAME,
    )
)
# Every match of the above holds one of these; most texts fail this quick test.
_MAY_HOLD = rf"\d{{3}}|\d\.\d|@|\+\d|\d(?:[ -]?\d){{12}}|[0-9a-fA-F]{{32}}|{_TITLE} \p{{L}}"

# Syllables that surrogate names are put together from, sixteen for each script.
_SYLLABLES = {
    "latin": "ba be da do ka ke la lo ma mi na no ra ro sa ti".split(),
    "cyrillic": "ба бе да до ка ке ла ло ма ми на но ра ро са ти".split(),
}
_ENDINGS = {
    "latin": {"male": "n", "female": "lia", "family": "ler"},
    "cyrillic": {"male": "н", "female": "лия", "family": "ленко"},
}
#: In the order in which they take precedence; the last is a name without a form of address.
NAME_KINDS = ("family", "female", "male", "name")
#: After so many draws in vain, the numbers set aside for surrogates count as used up.
USED_UP = 16
#: Draws before giving up, which happens only if a kind has about as many real values as there can be.
MOST_ROUNDS = 200
# Country codes of one, two and three digits.
_COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"


def _kind(found: Column) -> Column:
    return (
        F.when(found.contains("@"), "email")
        .when(F.regexp_like(found, F.lit(r"^[0-9a-fA-F]{32,}$")), "secret")
        .when(F.regexp_like(found, F.lit(r"^\d+(\.\d{1,3}){3}$")) & ~F.regexp_like(found, F.lit(r"\d{4}")), "address")
        .when(F.regexp_like(found, F.lit(r"^\d{3}-\d\d-\d{4}$")), "social")
        .when(F.regexp_like(found, F.lit(r"^\p{L}")), "name")
        .when(found.startswith("+") | found.contains("(") | (F.length(F.regexp_replace(found, r"\D", "")) < 13), "phone")
        .otherwise("card")
    )


def _pattern(text: Column) -> Column:
    """`PATTERN`, and the parts of all names in `text` wherever they stand alone, in the same case or in capitals."""
    names = F.array_join(F.regexp_extract_all(text, F.lit(f"({_NAME})"), F.lit(1)), "\n")
    parts = F.array_distinct(F.regexp_extract_all(names, F.lit(rf"(?<![\p{{L}}'’-])({_PART})"), F.lit(1)))
    longest_first = F.transform(F.sort_array(F.transform(parts, lambda p: F.struct(-F.length(p), p.alias("part")))), lambda p: p["part"])
    any_part = F.regexp_replace(F.array_join(longest_first, "|"), "['’]", "['’]")
    alone = F.concat(
        F.lit(rf"{PATTERN}|(?<![\p{{L}}\p{{M}}\p{{N}}])(?=(?:\p{{L}}['’])?\p{{Lu}})(?iu:"), any_part, F.lit(r")(?![\p{L}\p{M}\p{N}])")
    )
    return F.when(F.size(parts) > 0, alone).otherwise(PATTERN)


def _units(found: Column) -> Column:
    """A found text as units (kind, value, raw, lead): a name gives one for each word, with what stands before it."""
    kind, title = _kind(found), F.regexp_extract(found, rf"^({_TITLE} )", 1)
    gender = F.when(title == "", "name").when(F.rtrim(title, F.lit(". ")).isin(*MALE_TITLES), "male").otherwise("female")
    digits = F.regexp_replace(found, r"\D", "")
    # A plus sign stays: what follows is a country code.
    digits = F.when((kind == "phone") & found.startswith("+"), F.concat(F.lit("+"), digits)).otherwise(digits)
    value = F.when(kind.isin("phone", "card", "social"), digits).otherwise(F.lower(found))

    def unit(kind: Column, value: Column, raw: Column, lead: Column) -> Column:
        return F.struct(kind.alias("kind"), value.alias("value"), raw.alias("raw"), lead.alias("lead"))

    # Words without a capital, such as "van der", stay in front of the next one.
    words = F.regexp_extract_all(F.substring(found, F.length(title) + 1, F.length(found)), F.lit(r"( ?(?:[^\p{Lu} ]+ )*[^ ]+)"), F.lit(1))

    def of_name(word: Column, i: Column) -> Column:
        raw = F.regexp_extract(word, "([^ ]+)$", 1)
        lead = F.concat(F.when(i == 0, title).otherwise(""), F.regexp_extract(word, "^(.* )?", 0))
        role = F.when((title != "") & (i == F.size(words) - 1), "family").otherwise(gender)
        return unit(role, F.translate(F.lower(raw), "’", "'"), raw, lead)

    return F.when(kind != "name", F.array(unit(kind, value, found, F.lit("")))).otherwise(F.transform(words, of_name))


def _check_sum(digits: str) -> str:
    """SQL for the Luhn sum of a digit string, modulo 10."""
    digit = f"cast(substring({digits}, length({digits}) - i, 1) as int)"
    doubled = f"if(i % 2 = 1, {digit} * 2 - if({digit} > 4, 9, 0), {digit})"
    return f"(aggregate(transform(sequence(0, length({digits}) - 1), i -> {doubled}), 0, (a, b) -> a + b) % 10)"


def _nth(values: Column, digit: Column) -> Column:
    return F.get(values, F.conv(digit, 16, 10).cast("int"))


def _with_surrogates(values: DataFrame, key: str) -> DataFrame:
    """`values` (kind, value, draw) with a `surrogate` that depends on these and the key alone."""
    seed = F.concat_ws("\x1f", F.lit(key), "kind", "value", F.col("draw").cast("string"))
    mixed = F.sha2(seed, 512)
    rows = values.withColumn("_hex", mixed).withColumn("_digits", F.translate("_hex", "abcdef", "183746"))
    size = F.length("value")
    country = F.when(F.col("value").startswith("+"), F.length(F.regexp_extract("value", _COUNTRY, 0))).otherwise(
        F.greatest(size - 10, F.lit(0))
    )
    body = F.concat(F.substring("_digits", F.lit(1), size - 1), F.lit("0"))
    rows = rows.withColumn("_body", F.when(F.col("kind") == "card", body))
    card = F.expr(
        "if(kind = 'card', concat(substring(_body, 1, length(_body) - 1),"
        f" cast(({_check_sum('value')} - {_check_sum('_body')} + 10) % 10 as string)), null)"
    )

    def byte(at: int) -> Column:
        return F.conv(F.substring("_hex", at, 2), 16, 10)

    # 10.0.0.0/8 is private and 240.0.0.0/4 is reserved. Public addresses follow only where these are used up.
    reserved = (F.conv(F.substring("_hex", 9, 1), 16, 10).cast("int") + 240).cast("string")
    head = F.when(F.col("draw") < 4, F.lit("10")).when(F.col("draw") < USED_UP, reserved).otherwise(byte(9))
    # No social security number starts with 9.
    social = F.when(F.col("draw") < USED_UP, F.lit("9")).otherwise(F.substring("_digits", 1, 1))
    name = None
    for script, syllables in _SYLLABLES.items():
        known = F.array(*map(F.lit, syllables))
        draws = F.split(F.substring("_hex", F.lit(1), 3 + F.floor(F.col("draw") / 3).cast("int")), "")
        parts = F.transform(draws, partial(_nth, known))
        ending = F.when(F.col("kind") == "male", _ENDINGS[script]["male"]).when(F.col("kind") == "female", _ENDINGS[script]["female"])
        made = F.concat(F.array_join(parts, ""), ending.otherwise(_ENDINGS[script]["family"]))
        name = made if name is None else F.when(F.regexp_like("value", F.lit(r"\p{IsCyrillic}")), made).otherwise(name)
    # A digest has 128 digits; a longer secret takes as many more as it needs.
    more = F.transform(F.sequence(F.lit(1), F.ceil(size / 128).cast("int")), lambda i: F.sha2(F.concat_ws("\x1f", seed, i.cast("string")), 512))
    digests = F.when(size > 128, F.concat("_hex", F.array_join(more, ""))).otherwise(F.col("_hex"))
    letters = F.translate("_hex", "0123456789", "ghijkmnpqr")
    surrogate = (
        F.when(F.col("kind") == "email", F.concat(F.substring(letters, 1, 10), F.lit("@"), F.substring(letters, 11, 4), F.lit(".example.com")))
        .when(F.col("kind") == "secret", F.substring(digests, F.lit(1), size))
        .when(F.col("kind") == "address", F.concat_ws(".", head, byte(1), byte(3), byte(5)))
        .when(F.col("kind") == "social", F.concat(social, F.substring("_digits", 2, 8)))
        .when(F.col("kind") == "phone", F.concat(F.substring("value", F.lit(1), country), F.substring("_digits", F.lit(1), size - country)))
        .when(F.col("kind") == "card", card)
        .otherwise(name)
    )
    return rows.withColumn("surrogate", surrogate).drop("_hex", "_digits", "_body")


def build_registry(values: DataFrame, key: str) -> DataFrame:
    """A distinct surrogate for each distinct (kind, value), none of which is a real value of its kind."""
    real = values.select("kind", "value").distinct()
    now = _with_surrogates(real.withColumn("draw", F.lit(0)), key).checkpoint()
    for _ in range(MOST_ROUNDS):
        taken = now.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        owners = now.groupBy("kind", "surrogate").agg(F.min_by("value", F.struct("draw", "value")).alias("owner"))
        judged = now.join(owners, ["kind", "surrogate"]).join(taken, ["kind", "surrogate"], "left")
        judged = judged.withColumn("again", (F.col("value") != F.col("owner")) | F.col("real").isNotNull())
        if judged.where("again").isEmpty():
            return now
        drawn = judged.select("kind", "value", (F.col("draw") + F.col("again").cast("int")).alias("draw"))
        now = _with_surrogates(drawn, key).checkpoint()
    raise RuntimeError(f"no distinct surrogates after {MOST_ROUNDS} draws")


def _formatted() -> Column:
    """`surrogate` in the format of `raw`: its separators and its case."""
    filled = F.expr(
        "aggregate(split(raw, ''), struct('' as text, if(surrogate like '+%', 2, 1) as at), (a, c) -> if(c rlike '[0-9]',"
        " struct(concat(a.text, substring(surrogate, a.at, 1)) as text, a.at + 1 as at), struct(concat(a.text, c) as text, a.at as at))).text"
    )
    upper = (F.col("raw") == F.upper("raw")) & (F.col("raw") != F.lower("raw")) & ~F.endswith("raw", F.lit("."))
    return (
        F.when(F.col("kind").isin("phone", "card", "social"), filled)
        .when(upper & (F.length("raw") > 1), F.upper("surrogate"))
        .when(F.col("kind").isin(*NAME_KINDS), F.initcap("surrogate"))
        .otherwise(F.col("surrogate"))
    )


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """`docs` with surrogates in `text` and the number of replaced places in `n_replaced`.

    The same key gives the same surrogates for the same corpus; without it they can't be traced back.
    Returns one row per row of `docs`, with all its columns; the new column gets underscores in
    front if there is one of its name. Null texts stay null. Repeated rows are changed alike.
    """
    checkpoint_root(docs.sparkSession)
    count, mark = free_name(docs, "n_replaced"), free_name(docs, "_text_digest")
    new, between = free_name(docs, "_new"), free_name(docs, "_between")
    text = F.col("text")
    holds = F.coalesce(F.regexp_like(text, F.lit(_MAY_HOLD)) & F.regexp_like(text, F.lit(PATTERN)), F.lit(False))
    held = docs.where(holds).withColumn(mark, F.sha2(text, 256))
    found = held.select(mark, F.regexp_extract_all(text, F.concat(F.lit("("), _pattern(text), F.lit(")")), F.lit(1)).alias("found"))
    places = found.dropDuplicates([mark]).select(mark, F.posexplode("found").alias("place", "found"))
    units = places.select(mark, "place", F.posexplode(_units(F.col("found"))).alias("part", "unit"))
    units = units.select(mark, "place", "part", "unit.*").checkpoint()
    # A name is one value in all its roles: that of a family if it is one anywhere, else that of a woman or a man.
    group = F.when(F.col("kind").isin(*NAME_KINDS), "name").otherwise(F.col("kind")).alias("group")
    values = units.groupBy(group, "value").agg(F.min("kind").alias("kind"))
    registry = build_registry(values, key).select(group, "value", "surrogate")
    made = units.withColumn("group", group).join(registry, ["group", "value"]).select(mark, "place", "part", F.concat("lead", _formatted()).alias("text"))
    whole = made.groupBy(mark, "place").agg(F.sort_array(F.collect_list(F.struct("part", "text"))).alias("parts"))
    whole = whole.select(mark, F.struct("place", F.array_join("parts.text", "").alias("text")).alias("new"))
    texts = whole.groupBy(mark).agg(F.sort_array(F.collect_list("new")).alias(new))
    joined = held.join(texts.withColumnRenamed(mark, f"{mark}_of"), F.col(mark) == F.col(f"{mark}_of"))
    joined = joined.withColumn(between, F.split(text, _pattern(text), -1))
    renewed = F.array_join(
        F.transform(between, lambda gap, i: F.concat(gap, F.coalesce(F.get(new, i)["text"], F.lit("")))), ""
    )
    changed = joined.select(*((renewed if c == "text" else F.col(c)).alias(c) for c in docs.columns), F.size(new).alias(count))
    return docs.where(~holds).withColumn(count, F.lit(0)).union(changed)
