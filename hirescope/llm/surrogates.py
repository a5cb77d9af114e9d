"""Personal data and secrets in documents, replaced by keyed surrogates.

Every detected entity gets a replacement of its own kind and format, derived
from a secret key and the entity alone.  So one entity has one surrogate in all
documents, and texts stay readable and linkable without the real value.  The
distinct entities are checked together: no two share a surrogate, and no
surrogate is itself an entity of the corpus.  A person found once in a document
is replaced wherever the name stands in it.  All steps are DataFrame functions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.llm.given_names import given_names
from hirescope.llm.storage import sized, stored

#: Given names by gender and script that replace others.
GIVEN = {
    "female_latin": ["Alexandra", "Caroline", "Charlotte", "Christina", "Deborah", "Elizabeth", "Francesca", "Gabriela",
                     "Isabella", "Jennifer", "Margaret", "Michelle", "Patricia", "Stephanie", "Veronica", "Victoria"],
    "male_latin": ["Alexander", "Anthony", "Benjamin", "Christopher", "Frederick", "Gregory", "Jonathan", "Lawrence",
                   "Matthew", "Nicholas", "Patrick", "Richard", "Sebastian", "Theodore", "Vincent", "William"],
    "female_cyrillic": ["Александра", "Валентина", "Виктория", "Екатерина", "Елена", "Мария", "Надежда", "Татяна"],
    "male_cyrillic": ["Александър", "Борис", "Владимир", "Георги", "Димитър", "Иван", "Николай", "Петър"],
}
#: Titles before a name; their dots may be missing.
TITLES = ["Mr.", "Mrs.", "Ms.", "Miss", "Mx.", "Dr.", "Prof.", "Professor", "Doctor", "Sir", "Dame", "Lady", "Lord", "Rev.", "Herr", "Frau", "Señor",
          "Señora", "Señorita", "Sr.", "Sra.", "Srta.", "Don", "Doña", "Dra.", "Madame", "Monsieur", "Mademoiselle", "Mme", "Mlle", "Signor", "Signora",
          "Senhor", "Senhora", "Pan", "Pani", "г-н", "г-жа", "г-ца", "д-р", "проф.", "Д-р", "Проф.", "Г-н", "Г-жа", "господин", "госпожа"]
#: Syllables of made-up family names, sixteen for each script.
SYLLABLES = {
    "latin": ["ba", "den", "fi", "gor", "ha", "kel", "li", "mar", "no", "per", "ra", "sel", "to", "ven", "wi", "zan"],
    "cyrillic": ["ба", "ве", "го", "дан", "жи", "зо", "ка", "лин", "ма", "не", "пе", "ро", "сто", "та", "фи", "ян"],
}

_WORD = r"\p{Lu}[\p{L}\p{M}]*+(?:['’-]\p{Lu}[\p{L}\p{M}]*+)*+"
_NEXT = r"(?=\p{Lu}[\p{L}'’])"
_HEX = "[0-9A-Fa-f]{1,4}"
_TITLED = "|".join(t.replace(".", "\\.?") for t in TITLES)
#: What is detected, in order of precedence; each pattern matches one entity and has no group.
#: The last three match titles and runs of capitalised words, word by word with the space behind; a table tells which are names.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,6}\.[A-Za-z]{2,24}",
    "key": r"\b(?:AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|sk-[0-9A-Za-z]{32,64})\b",
    "secret": r"(?<![0-9A-Za-z_/+-])(?=[0-9A-Za-z_/+-]{16})(?<=(?:token|key|secret|password)[\"']?\s?[=:]\s?[\"']?)[0-9A-Za-z_/+-]{16,}+",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "ipv6": rf"(?<![\p{{L}}\p{{N}}:.])(?=[A-Fa-f]{{0,4}}[0-9:])(?=[A-Fa-f:]{{0,39}}[0-9])(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}(?::{_HEX}){{0,6}})?::(?:{_HEX}(?::{_HEX}){{0,6}})?)(?![\p{{L}}\p{{N}}:]|\.\d)",
    "card": r"(?<![\d-])(?:\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}(?:[ -]?\d{3})?|3[47]\d{2}[ -]?\d{6}[ -]?\d{5}|3[0689]\d{2}[ -]?\d{6}[ -]?\d{4})(?![\d-]*\d)",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|(?<!\d)\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)|\+\d{1,3}(?:[ -]?\d{2,4}){3,4}(?!\d)",
    "id": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]*\d)",
    "title": rf"(?<![\p{{L}}\p{{N}}])(?:{_TITLED}) {_NEXT}",
    "word": rf"(?<![\p{{L}}\p{{N}}]){_WORD}(?: \p{{Lu}}\.)? {_NEXT}",
    "last": rf"(?<= )\G{_WORD}",
}
ANY = "|".join(PATTERNS.values())
_PREFIX = "^(AKIA|gh[pousr]_|sk-)"


def _name(entity: Column) -> Column:
    """The name in a matched word, without an initial and the space behind it."""
    return F.regexp_extract(entity, f"^{_WORD}", 0)


def _kind(entity: Column, given: Column, named: Column, word: Column) -> Column:
    """The kind of a matched entity, null for a word that is no name.

    ``given`` is the kind of given name that the word is, ``named`` whether a
    name or title before makes it a name, ``word`` whether it is one of a run of words.
    """
    out = F.when(entity.rlike("@"), "email").when(entity.rlike(_PREFIX), "key")
    out = out.when(entity.endswith(" ") & given.isNotNull(), given)
    out = out.when(named & entity.rlike(r"^\p{IsCyrillic}"), "family_cyrillic").when(named, "family_latin").when(word, None)
    return (out.when(entity.contains(":"), "ipv6").when(entity.rlike("[A-Za-z_/]"), "secret")
            .when(entity.rlike(r"^\d+\.\d+\.\d+\.\d+$"), "ip")
            .when(entity.rlike(r"^\d") & (F.length(F.regexp_replace(entity, r"\D", "")) >= 14), "card")
            .when(entity.rlike(r"^\d{3}-\d{2}-\d{4}$"), "id").otherwise("phone"))


def _spots(found: DataFrame, names: DataFrame) -> DataFrame:
    """(_row, at, entity, kind) of everything matched; kind is null for words that are no names."""
    title = lambda c: F.coalesce(c.rlike(f"^(?:{_TITLED}) $"), F.lit(False))
    before = lambda i, k: F.when(i >= k, F.get("_found", i - k))
    spots = found.select("_row", F.posexplode(F.transform("_found", lambda x, i: F.struct(
        x.alias("entity"), before(i, 1).alias("before"), before(i, 2).alias("earlier")))).alias("at", "e")).select("_row", "at", "e.*")
    part = lambda c: F.regexp_extract(c, r"^[\p{L}\p{M}]+", 0)
    names = names.groupBy("name").agg(F.min("kind").alias("given"))
    names = sized(stored(names, "given-names"))
    spots = spots.withColumn("name", part(F.col("entity"))).join(names, "name", "left").drop("name")
    spots = spots.withColumn("name", part(F.col("before"))).join(names.withColumnRenamed("given", "given_before"), "name", "left")
    after = F.coalesce(F.col("before").endswith(" "), F.lit(False))
    named = after & (title(F.col("before")) | F.col("given_before").isNotNull() | title(F.col("earlier")))
    word = after | F.col("entity").endswith(" ")
    kind = F.when(~title(F.col("entity")), _kind(F.col("entity"), F.col("given"), named, word))
    return spots.select("_row", "at", "entity", kind.alias("kind"))


def _canonical(entity: Column, kind: Column) -> Column:
    """What makes two spellings one entity: digits of numbers, without a phone's country code; e-mail and names without case."""
    digits = F.regexp_replace(entity, r"\D", "")
    return F.when(kind == "phone", F.right(digits, F.lit(10))).when(kind.isin("card", "id"), digits).when(
        kind.isin("email", "ipv6"), F.lower(entity)).when(_is_name(kind), F.lower(_name(entity))).otherwise(entity)


def _is_name(kind: Column) -> Column:
    return kind.rlike("_(latin|cyrillic)$")


def _pick(digest: Column, at, choices: Column, n: int) -> Column:
    """One of n choices by four hex digits of a digest, from position ``at`` (counted round)."""
    place = F.lit(1) + F.pmod(F.lit(at) * 4 if isinstance(at, int) else at * 4, F.lit(60))
    return F.get(choices, F.pmod(F.conv(F.substr(digest, place.cast("int"), F.lit(4)), 16, 10).cast("int"), F.lit(n)).cast("int"))


def _shaped(entity: Column, digest: Column, keep: Column) -> Column:
    """Other letters and digits in the same places; the first ``keep`` characters stay."""
    sets = [("[0-9]", "0123456789"), ("[a-z]", "abcdefghijklmnopqrstuvwxyz"), ("[A-Z]", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")]

    def other(c: Column, i: Column) -> Column:
        out = F.when(i < keep, c)
        for pattern, letters in sets:
            out = out.when(c.rlike(pattern), _pick(digest, i, F.split(F.lit(letters), ""), len(letters)))
        return out.otherwise(c)

    return F.array_join(F.transform(F.split(entity, ""), other), "")


def _checked(digits: Column) -> Column:
    """A card number with its last digit set so that the Luhn sum holds."""
    body = F.substr(digits, F.lit(1), F.length(digits) - 1)
    doubled = F.transform(F.reverse(F.split(body, "")), lambda c, i: F.when(
        i % 2 == 0, F.floor(c.cast("int") * 2 / 10) + (c.cast("int") * 2) % 10).otherwise(c.cast("int")).cast("int"))
    total = F.aggregate(doubled, F.lit(0), lambda a, x: a + x)
    return F.concat(body, F.pmod(F.lit(10) - total % 10, F.lit(10)).cast("string"))


def surrogate(canonical: Column, kind: Column, attempt: Column, key: str) -> Column:
    """The replacement of one entity; another one for each attempt."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, canonical, attempt.cast("string")), 256)
    byte = lambda k: F.conv(F.substr(digest, F.lit(1 + 2 * k), F.lit(2)), 16, 10)
    # Private addresses first, then reserved ones, then all, so that retries end for any number of addresses.
    network = F.when(attempt == 0, 10).when(attempt == 1, 240 + byte(3).cast("int") % 15).otherwise(1 + byte(3).cast("int") % 254)
    out = F.when(kind == "ip", F.concat_ws(".", network.cast("string"), byte(0), byte(1), byte(2)))
    out = out.when(kind == "card", _checked(_shaped(canonical, digest, F.when(F.length(canonical) < 16, 2).otherwise(1))))
    out = out.when(kind == "ipv6", F.concat_ws(":", F.lit("2001:db8"), *[F.substr(digest, F.lit(1 + 4 * k), F.lit(4)) for k in range(6)]))
    out = out.when(kind == "email", F.concat(_shaped(F.regexp_extract(canonical, r"^(.*)\.[^.]+$", 1), digest, F.lit(0)),
                                             F.regexp_extract(canonical, r"(\.[^.]+)$", 1)))
    for group, names in GIVEN.items():
        more = F.when(attempt > 0, F.concat(F.lit("-"), _family(digest, group.split("_")[1], attempt))).otherwise("")
        out = out.when(kind == group, F.concat(_pick(digest, 0, F.array(*map(F.lit, names)), len(names)), more))
    for script in SYLLABLES:
        out = out.when(kind == f"family_{script}", _family(digest, script, attempt))
    return out.otherwise(_shaped(canonical, digest, F.when(kind == "key", 4).otherwise(0)))


def _family(digest: Column, script: str, attempt: Column) -> Column:
    """A made-up family name; later attempts have more syllables."""
    parts = F.array(*map(F.lit, SYLLABLES[script]))
    return F.initcap(F.array_join(F.transform(F.sequence(F.lit(0), attempt + 3), lambda i: _pick(digest, i, parts, 16)), ""))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, canonical, surrogate) of distinct entities, with no surrogate twice and none that is an entity.

    Entities whose surrogate is taken try again; each attempt draws from a
    larger or other range, so a few attempts settle all.
    """
    open_ = stored(entities.select("kind", "canonical").distinct(), "entities")
    taken, done, attempt = open_.select(F.lower("canonical").alias("s")), None, 0
    while True:
        tried = open_.withColumn("surrogate", surrogate(F.col("canonical"), F.col("kind"), F.lit(attempt), key))
        tried = tried.withColumn("s", F.lower("surrogate"))
        first = F.row_number().over(Window.partitionBy("s").orderBy("kind", "canonical")) == 1
        free = tried.join(taken.distinct().withColumn("used", F.lit(True)), "s", "left")
        tried = stored(free.withColumn("good", first & F.col("used").isNull()).drop("used"), "surrogates")
        good = tried.where("good")
        done = good if done is None else done.unionByName(good)
        open_ = tried.where("not good").select("kind", "canonical")
        if open_.isEmpty():
            return done.select("kind", "canonical", "surrogate")
        taken, attempt = taken.unionByName(good.select("s")), attempt + 1


def _cased(replacement: Column, like: Column) -> Column:
    """A name in capitals or small letters where the other one is."""
    return F.when((F.length(like) > 1) & (like == F.upper(like)), F.upper(replacement)).when(
        like == F.lower(like), F.lower(replacement)).otherwise(replacement)


def _rendered(entity: Column, kind: Column, replacement: Column) -> Column:
    """The surrogate in the entity's own spelling: country code, separators between digits, upper case."""
    own = F.regexp_replace(entity, r"\D", "")
    replacement = F.when(kind == "phone", F.concat(F.left(own, F.greatest(F.length(own) - 10, F.lit(0))), replacement)).otherwise(replacement)
    digits = F.aggregate(F.split(entity, ""), F.struct(F.lit("").alias("out"), F.lit(0).alias("i")), lambda acc, c: F.when(
        c.rlike("[0-9]"), F.struct(F.concat(acc["out"], F.substr(replacement, acc["i"] + 1, F.lit(1))).alias("out"), (acc["i"] + 1).alias("i")))
        .otherwise(F.struct(F.concat(acc["out"], c).alias("out"), acc["i"].alias("i"))))["out"]
    return F.when(kind.isin("card", "phone", "id"), digits).when(
        (kind == "email") & (entity == F.upper(entity)), F.upper(replacement)).when(
        _is_name(kind), F.concat(_cased(replacement, _name(entity)), F.substr(entity, F.length(_name(entity)) + 1))).otherwise(replacement)


def _mentions(people: Column) -> Column:
    """A pattern for other mentions of people (name, family, surrogate): family names in any case, given names with a capital or in capitals."""
    names = F.transform(people, lambda p: F.when(p["family"], F.concat(F.lit("(?iu:"), p["name"], F.lit(")"))).otherwise(
        F.concat(F.initcap(p["name"]), F.lit("|"), F.upper(p["name"]))))
    return F.concat(F.lit(r"(?<![\p{L}\p{N}])(?=\p{L})(?:"), F.array_join(names, "|"), F.lit(r")(?![\p{L}\p{N}])"))


def _with_mentions(text: Column, pattern: Column, people: Column) -> Column:
    """(text, n): a piece of text with its n mentions of people replaced."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    other = lambda m: _cased(F.get(F.filter(people, lambda p: p["name"] == F.lower(m)), F.lit(0))["surrogate"], m)
    joined = F.array_join(F.zip_with(F.split(text, pattern, -1), found, lambda a, m: F.concat(a, F.coalesce(other(m), m, F.lit("")))), "")
    some = F.size(people) > 0
    return F.struct(F.when(some, joined).otherwise(text).alias("text"), F.when(some, F.size(found)).otherwise(0).alias("n"))


def pseudonymize(documents: DataFrame, key: str, names: DataFrame | None = None) -> DataFrame:
    """``documents`` with every detected entity replaced, plus n_replaced and kinds.

    ``documents`` needs doc_id and text; its other columns stay, except that
    columns called n_replaced or kinds are replaced.  Null and empty texts stay
    as they are with nothing replaced; repeated rows are all kept.  ``names``
    (name, kind) holds the given names by which person names are found, with a
    kind of GIVEN; without it, ``given_names`` does.
    """
    names = given_names(documents.sparkSession) if names is None else names
    documents = documents.drop("n_replaced", "kinds")
    row = F.xxhash64("doc_id", "text")
    found = documents.select(row.alias("_row"), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)).alias("_found"))
    found = stored(found.where(F.size("_found") > 0), "entities-found")
    all_spots = stored(_spots(found, names).distinct(), "entity-spots")
    spots = all_spots.where("kind is not null").withColumn("canonical", _canonical(F.col("entity"), F.col("kind")))
    surrogates = assign_surrogates(spots, key)
    person = F.when(_is_name(F.col("kind")), F.struct(
        F.col("canonical").alias("name"), F.col("kind").startswith("family").alias("family"), "surrogate"))
    new = spots.join(surrogates, ["kind", "canonical"]).select(
        "_row", "at", "kind", _rendered(F.col("entity"), F.col("kind"), F.col("surrogate")).alias("new"), person.alias("person"))
    # Words that are no names by themselves are searched for mentions, in documents where something else is replaced.
    others = all_spots.where("kind is null").join(spots.select("_row").distinct(), "_row", "left_semi")
    new = (new.unionByName(others.select("_row", "at", "kind", F.col("entity").alias("new")), allowMissingColumns=True)
           .groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("at", "new", F.col("kind").isNull().alias("open")))).alias("new"),
                                F.sort_array(F.collect_set("person"), asc=False).alias("people"),  # a longer name before its beginning
                                F.array_sort(F.collect_set("kind")).alias("kinds"), F.count("kind").alias("n")))
    new = sized(stored(new.withColumn("mentions", _mentions(F.col("people"))), "replacements"))
    searched = lambda text: _with_mentions(text, F.col("mentions"), F.col("people"))
    pieces = F.flatten(F.zip_with(F.split("doc.text", ANY, -1), "new", lambda a, b: F.array(searched(a), F.when(
        b["open"], searched(b["new"])).otherwise(F.struct(F.coalesce(b["new"], F.lit("")).alias("text"), F.lit(0).alias("n"))))))
    # The documents' own columns stay in one, so that none can clash with those of the replacements.
    keyed = documents.select(F.struct(*documents.columns).alias("doc"), row.alias("_row"))
    own = lambda text: [text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in documents.columns]
    changed = keyed.join(new, "_row").withColumn("pieces", pieces).select(
        *own(F.array_join("pieces.text", "")), (F.col("n") + F.aggregate("pieces.n", F.lit(0), lambda a, n: a + n)).alias("n_replaced"), "kinds")
    clean = keyed.join(new.select("_row"), "_row", "left_anti").select(
        *own(F.col("doc.text")), F.lit(0).cast("long").alias("n_replaced"), F.array().cast("array<string>").alias("kinds"))
    return changed.unionByName(clean)


def surrogate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their personal data and secrets replaced.

    The key is the session's setting spark.hirescope.surrogate.key.  Without it,
    each call draws a random one, so surrogates agree within a result only.
    """
    key = spark.conf.get("spark.hirescope.surrogate.key", None) or secrets.token_hex(32)
    return pseudonymize(spark.read.parquet(f"{folder}/documents.parquet"), key).select("doc_id", "text", "n_replaced", "kinds")
