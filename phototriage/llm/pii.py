"""Replaces personal data and secrets in texts by surrogates of the same kind and form.

Detection and replacement are built-in SQL functions, so whole texts stay in the JVM.

1. One pass finds the entities of each text: e-mail addresses, phone, card and identity numbers,
   IP addresses, account keys, passwords and tokens, and names after a form of address.
2. Each distinct value gets one surrogate, drawn by a keyed hash: digits for digits, letters for
   letters of the same script and case, IP addresses for IP addresses, given names of the same
   gender and script.  A value that recurs anywhere gets the same surrogate, so references hold.
3. Surrogates are checked against each other and against all original values; where two meet, all
   but the first are drawn again until every value has its own.
4. Texts with entities are put together again from the stretches between them and the surrogates.
   Where a stretch mentions a word of a name found in the same text, the word's surrogate stands in.

Without the key the surrogates can't be traced back by trying likely values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phototriage.llm.common import materialise, with_row_key

MAX_DRAWS = 20
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CYRILLIC, CYRILLIC_UPPER = "абвгдежзийклмнопрстуфхцчшщыэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЫЭЮЯ"

# Patterns by kind, tried in this order at each place.  All start at a word's beginning and most
# use possessive repetition, so text without entities is read once.
# A word of a name, without the ending of a genitive.
NAME_PART = r"\p{Lu}(?:[\p{L}\p{M}]|['’-](?=\p{L})(?!s(?!\p{L})))++"
NAME_WORD = r"(?<![\p{L}\p{M}\p{N}_])" + NAME_PART
# Words that begin a sentence after a name rather than belong to it.
NOT_NAMES = "The|He|She|It|They|We|You|And|But|In|On|At|Der|Die|Das|Er|Sie|Es|Und|Le|La|Les|Il|Elle|Et|El|Ella|Он|Она|Они|Но"
MALE = r"Mr\.?|Sir|Herrn?|M\.|Monsieur|Señor|Sr\.|Don|господин|г-н"
FEMALE = r"Mrs\.?|Ms\.?|Miss|Madam|Frau|Mme\.?|Mlle\.?|Madame|Señora|Sra\.|Doña|госпожа|г-жа"
TITLE = rf"(?:{MALE}|{FEMALE}|Dr\.?|Doctor|Prof\.?|Professor|Docteur|Professeur|Doktor|Dra\.|Доктор|доктор|Профессор|профессор)"
# Titles may follow each other, as in Frau Dr.
ADDRESS = rf"{TITLE}\s{{1,2}}(?:{TITLE}\s{{1,2}}){{0,2}}"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
SECRET_CUE = r"""(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)["']?\s{0,3}[=:]\s{0,3}["']?"""
# Between a phone number's digits; at most two of them follow each other.
GAP = r"[ \u00a0\u202f./()-]{0,2}"
DATE = r"\d\d[./-]\d\d[./-](?:19|20)\d\d(?!\d)"
# Digits grouped by thousands are an amount, unless a word before them says otherwise.
GROUPED = r"\d{1,3}(?:[ \u00a0\u202f.]\d{3})+(?![ .]?\d)"
CALL = r"(?i:call|phone|mobile|fax|tel|telefon|tél|mobil|handy|тел)[.:]{0,2} "
HEX = "[0-9A-Fa-f]{1,4}"
PATTERNS = {
    "email": r"[\w.%+-]++@[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?\.[A-Za-z]{2,}",
    "secret": SECRET_CUE + r"""[^\s"',;]{8,}""",
    "key": r"(?:AKIA|ASIA)[A-Z0-9]{16}\b|(?:ghp|gho|ghs)_[A-Za-z0-9]{30,}|sk-[A-Za-z0-9_-]{20,}|xox[abp]-[A-Za-z0-9-]{10,}",
    "ip": rf"(?:{OCTET}\.){{3}}{OCTET}(?![.]?\d)",
    "ipv6": rf"(?=[A-Fa-f:]*\d)(?:(?:{HEX}:){{7}}{HEX}|{HEX}(?::{HEX}){{0,6}}::(?:{HEX}(?::{HEX}){{0,5}})?)(?![\w:])",
    "number": r"\d{3}-\d{2}-\d{4}(?![\w-])|\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-])|\d{4}[ -]\d{6}[ -]\d{5}(?![\w-])",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    # Numbers of the North American plan, then any with a country's prefix or a leading 0, then local ones.
    "phone": rf"\+1(?:{GAP}\d){{10}}(?!\w)|\+\d(?:{GAP}\d){{7,14}}(?!\w)|(?!{DATE})\(?0(?!00)\d(?:{GAP}\d){{6,13}}(?![\w-])|"
             rf"(?=[+(\d])(?:(?!{GROUPED})|(?<={CALL}))(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{2,4}}\)[ .-]?|\d{{2,4}}[ .-])\d{{3,4}}[ .-]\d{{3,4}}(?![\w-])",
    "name": rf"{ADDRESS}{NAME_PART}(?:\s(?!(?:{NOT_NAMES})(?!\p{{L}})){NAME_PART}){{0,2}}",
}
ENTITY = r"(?<![\p{L}\p{N}_@])(?=[+(\p{L}\p{N}_.%-])(?:" + "|".join(PATTERNS.values()) + ")"
# Given names to choose from: Latin male, Latin female, Cyrillic male, Cyrillic female.
GIVEN = {
    "male": "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leo Martin Nils Oscar Paul",
    "female": "Anna Berta Clara Diana Emma Flora Greta Helena Ines Julia Karin Laura Maria Nora Olivia Paula",
    "male_cyrillic": "Андрей Борис Виктор Глеб Денис Егор Захар Игорь Кирилл Лев Максим Никита Олег Павел Роман Сергей",
    "female_cyrillic": "Алла Белла Вера Галина Дарья Елена Жанна Зоя Инна Кира Лидия Мария Нина Ольга Полина Раиса",
}
SYLLABLES = "bar ben cor dal den fal gar hol kel lan mar nor per ros tal ver"
SYLLABLES_CYRILLIC = "бар вен гор дал ден жар зор кол лан мар нор пер рос тал хол шер"


def entities(text: Column) -> Column:
    """The entities of a text in order, as they stand there."""
    return F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))


def kind_of(entity: Column) -> Column:
    """Name of the first pattern that matches the whole entity."""
    kinds = [F.when(entity.rlike(f"^(?:{p})$"), F.lit(k)) for k, p in PATTERNS.items()]
    return F.coalesce(*kinds, F.lit("number"))


def cue_of(entity: Column, kind: Column) -> Column:
    """What precedes the value itself: a form of address, or a secret's label."""
    return (F.when(kind == "name", F.regexp_extract(entity, f"^{ADDRESS}", 0))
            .when(kind == "secret", F.regexp_extract(entity, f"^{SECRET_CUE}", 0)).otherwise(F.lit("")))


def values_of(found: DataFrame) -> DataFrame:
    """``found`` (with ``entity``) with ``cue`` and ``parts``: the values that get surrogates, with their kinds.

    The words of a name are values of their own, so that either alone still refers to the person.
    E-mail and IPv6 addresses mean the same in either case.
    """
    found = found.withColumn("kind", kind_of(F.col("entity")))
    found = found.withColumn("cue", cue_of(F.col("entity"), F.col("kind")))
    value = F.expr("substring(entity, length(cue) + 1)")
    gender = F.when(F.col("cue").rlike(rf"^(?:{FEMALE})\s"), F.lit("female")).otherwise(F.lit("male"))
    words = F.split(value, r"\s")
    named = F.transform(words, lambda w, i: F.struct(
        F.when(i == F.size(words) - 1, F.lit("surname")).otherwise(gender).alias("kind"), w.alias("value")))
    single = F.array(F.struct("kind", F.when(F.col("kind").isin("email", "ipv6"), F.lower(value)).otherwise(value).alias("value")))
    return found.withColumn("parts", F.when(F.col("kind") == "name", named).otherwise(single))


def _byte(digest: Column, i: Column | int) -> Column:
    """Byte ``i`` of a digest in hexadecimal digits, which repeats after 64."""
    at = (F.lit(i) if isinstance(i, int) else i) % 64 * 2 + 1
    return F.conv(F.substring(digest, at, F.lit(2)), 16, 10).cast("int")


def _pick(words: str, digest: Column, i: int) -> Column:
    choices = words.split()
    return F.element_at(F.array(*map(F.lit, choices)), _byte(digest, i) % len(choices) + 1)


def _same_form(value: Column, digest: Column) -> Column:
    """``value`` with every digit and letter replaced by another of its class."""
    def other(c: Column, i: Column) -> Column:
        out = c
        for alphabet in (CYRILLIC_UPPER, CYRILLIC, UPPER, LOWER, DIGITS):
            at, n = F.instr(F.lit(alphabet), c), len(alphabet)
            # A step of 1 to n - 1 places never gives the same character.
            moved = (at - 1 + 1 + _byte(digest, i) % (n - 1)) % n + 1
            out = F.when(at > 0, F.substring(F.lit(alphabet), moved, F.lit(1))).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(value, ""), other), "")


def surrogate(kind: Column, value: Column, key: str, draw: Column) -> Column:
    """The surrogate of ``value`` in its ``draw``-th drawing."""
    # The key frames the message on both sides, so a digest can't be continued to another value's.
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, value, draw.cast("string"), F.lit(key)), 512)
    same = _same_form(value, digest)
    cyrillic = value.rlike(r"\p{IsCyrillic}")
    address = F.concat_ws(".", F.lit("10"), *[_byte(digest, i).cast("string") for i in (0, 1, 2)])
    mail = F.concat(F.substring_index(same, "@", 1), F.lit("@"), F.substring(digest, 100, 6), F.lit(".example.com"))
    key_head = F.regexp_extract(value, r"^(?:A[KS]IA|gh[pos]_|sk-|xox[abp]-)", 0)
    country = F.regexp_extract(value, r"^(?:\+\d{1,3}(?=\D)|\(?0)", 0)
    # Names are lengthened by a syllable for each further drawing, up to four, so they never run out.
    extra = F.concat(*[F.when(draw > i, F.when(cyrillic, _pick(SYLLABLES_CYRILLIC, digest, 8 + i)).otherwise(
        _pick(SYLLABLES, digest, 8 + i))).otherwise(F.lit("")) for i in range(4)])
    given = F.lit(None).cast("string")
    for gender in ("male", "female"):
        given = F.when((kind == gender) & cyrillic, _pick(GIVEN[f"{gender}_cyrillic"], digest, 0)).when(
            kind == gender, _pick(GIVEN[gender], digest, 0)).otherwise(given)
    family = [F.concat(*[_pick(s, digest, i) for i in range(3)]) for s in (SYLLABLES_CYRILLIC, SYLLABLES)]
    return (F.when(kind == "email", mail)
            .when(kind == "ip", F.when(draw < 4, address).otherwise(
                F.concat_ws(".", (_byte(digest, 3) % 223 + 1).cast("string"), *[_byte(digest, i).cast("string") for i in (4, 5, 6)])))
            .when(kind == "ipv6", F.concat(F.lit("fd"), F.substring(digest, 1, 2), *[
                F.concat(F.lit(":"), F.substring(digest, 4 * i + 1, 4)) for i in range(1, 8)]))
            .when(kind == "key", F.concat(key_head, _tail(same, key_head)))
            .when(kind == "phone", F.concat(country, _tail(same, country)))
            .when(kind == "surname", F.concat(F.initcap(F.when(cyrillic, family[0]).otherwise(family[1])), extra))
            .when(kind.isin("male", "female"), F.concat(given, extra))
            .otherwise(same))


def _tail(text: Column, head: Column) -> Column:
    """``text`` from the length of ``head`` on."""
    return F.substring(text, F.length(head) + 1, F.length(text))


def distinct_surrogates(values: DataFrame, key: str, max_draws: int = MAX_DRAWS) -> DataFrame:
    """``kind, value, surrogate`` for distinct ``values`` (``kind, value``): no surrogate comes twice
    or is itself an original value.

    In each drawing the smallest value keeps a surrogate that several drew; the others, and values
    whose surrogate is taken already, draw again.
    """
    settled = None
    open_ = values
    for draw in range(max_draws):
        drawn = open_.select("kind", "value", surrogate(
            F.col("kind"), F.col("value"), key, F.lit(draw)).alias("surrogate"))
        first = drawn.groupBy("surrogate").agg(F.min(F.struct("kind", "value")).alias("first"))
        first = first.join(values.select(F.col("value").alias("surrogate")).distinct(), "surrogate", "left_anti")
        if settled is not None:
            first = first.join(settled.select("surrogate"), "surrogate", "left_anti")
        kept = materialise(first.select("first.kind", "first.value", "surrogate"), "surrogates")
        settled = kept if settled is None else settled.unionByName(kept)
        open_ = materialise(open_.join(kept, ["kind", "value"], "left_anti"), "surrogates-open")
        if open_.isEmpty():
            return settled
    raise RuntimeError(f"values without a surrogate of their own after {max_draws} drawings")


def _with_names(stretch: Column, names: Column) -> Column:
    """``stretch`` with each whole word that is in the map ``names`` replaced."""
    words = F.regexp_extract_all(stretch, F.lit(NAME_WORD), F.lit(0))
    return F.array_join(F.zip_with(F.split(stretch, NAME_WORD, -1), words, lambda gap, word: F.concat(
        gap, F.coalesce(names[word], word, F.lit("")))), "")


def replace_personal_data(docs: DataFrame, *, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row, text, n_entities``: every row of ``docs`` whole, and its text with surrogates.

    Texts without entities, null and empty ones included, come back unchanged.  Repeated rows get
    the same surrogates.
    """
    rows = with_row_key(docs, id_col, text_col)
    found = rows.select("id_key", "text_key", F.explode(F.array_distinct(entities(F.col("text")))).alias("entity"))
    found = materialise(values_of(found.distinct()), "entities")
    parts = found.select("id_key", "text_key", "entity", "cue", F.posexplode("parts").alias("at", "part")).select(
        "id_key", "text_key", "entity", "cue", "at", "part.kind", "part.value")
    chosen = distinct_surrogates(materialise(parts.select("kind", "value").distinct(), "values"), key)
    spelt = parts.join(chosen, ["kind", "value"]).groupBy("id_key", "text_key", "entity", "cue").agg(
        F.sort_array(F.collect_list(F.struct("at", "surrogate", "kind", "value"))).alias("s"))
    spelt = spelt.withColumn("new", F.concat("cue", F.array_join("s.surrogate", " ")))
    spelt = spelt.withColumn("words", F.transform(F.filter("s", lambda p: p.kind.isin("surname", "male", "female")),
                                                  lambda p: F.struct(p.value.alias("value"), p.kind.alias("kind"), p.surrogate.alias("surrogate"))))
    maps = spelt.groupBy("id_key", "text_key").agg(
        F.map_from_entries(F.collect_list(F.struct("entity", "new"))).alias("new"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("words"))), asc=False).alias("words"))
    # A word that is one person's surname and another's given name counts as the surname, which sorts first.
    first = F.filter("words", lambda w, i: (i == 0) | (F.get("words", i - 1).value != w.value))
    maps = materialise(maps.select("id_key", "text_key", "new", F.map_from_entries(F.transform(
        first, lambda w: F.struct(w.value, w.surrogate))).alias("names")), "replacements")
    # Texts move to their replacements at any size: looking for entities once more costs more.
    joined = rows.join(maps.hint("merge"), ["id_key", "text_key"], "left")
    gaps = F.split("text", ENTITY, -1)
    gaps = F.when(F.size("names") > 0, F.transform(gaps, lambda gap: _with_names(gap, F.col("names")))).otherwise(gaps)
    ends = F.transform(entities(F.col("text")), lambda e: F.col("new")[e])
    text = F.array_join(F.zip_with(gaps, ends, lambda gap, end: F.concat(gap, F.coalesce(end, F.lit("")))), "")
    return joined.select("row", F.when(F.col("new").isNull(), F.col("text")).otherwise(text).alias("text"),
                         F.coalesce(F.size("new"), F.lit(0)).alias("n_entities"))


def surrogate_documents(spark, data_dir: str, key: str = "phototriage") -> DataFrame:
    """Every document with its personal data and secrets replaced."""
    found = replace_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"), key=key)
    return found.select("row.doc_id", "text", "n_entities")


def without_personal_data(docs: DataFrame, *, key: str = "phototriage", text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in the text; ``n_chars``, where there is such a column, follows the text."""
    found = replace_personal_data(docs, key=key, text_col=text_col)
    changed = {text_col: F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("n_entities") > 0, F.length("text")).otherwise(F.col("row.n_chars"))
    return found.select(*[changed.get(c, F.col(f"row.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])
