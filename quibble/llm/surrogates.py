"""Personal data replaced by surrogates of the same kind.

Emails, phone numbers, card, account and identity numbers, IP addresses, secret
keys and names after a title are found by pattern.  Once a text has named somebody
in this way, its other mentions of the given or family name are replaced as well.  Each different value gets one
surrogate for the whole corpus, made from a keyed hash, so mentions of one
person stay together and can't be traced back without the key.  A surrogate
keeps the kind and the format: digits stand where digits stood, a given name
keeps gender and script, and capitals stay capitals.

Distinct values must stay distinct.  All surrogates are checked against each
other and against the values found in the corpus; whichever clash are made anew
until none do.  Names get longer each time, so they never run out.  Numbers keep
their length: where the corpus holds many of those that a length allows, the free
ones are dealt out in a keyed order, and real ones only when none is free.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quibble.operators.ranking import with_global_position
from quibble.operators.staging import Staging

FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|Κυρία"
MALE_TITLES = "Mr|Herr|Herrn|Monsieur|Señor|Sr|Господин|Κύριος"
# These don't tell the gender; the given name's ending does.
OTHER_TITLES = "Dr|Prof|Doctor|Professor|Доктор"
_TITLE = rf"(?:{FEMALE_TITLES}|{MALE_TITLES}|{OTHER_TITLES})\.? "
_PARTICLE = "(?:von|vom|van|der|den|ten|zu|de|del|della|di|da|dos|la|le|bin|al) "

# National numbers in groups.  Dates, and counts in groups of three, have other forms.
_NATIONAL = "|".join(
    (
        r"(?:1[ .-])?[2-9]\d\d[ .-]\d{3}[ .-]\d{4}",
        r"0\d{1,4}[ /-]\d{6,8}",
        r"0\d{1,4}[ .-]\d{3,4}[ .-]\d{3,4}",
        r"0\d(?:[ .-]\d\d){4}",
        r"\d{2,4}[ -]\d{3}[ -]\d\d[ -]\d\d",
        r"\d{3}(?:[ -]\d\d){3}",
    )
)
_NAME = r"\p{Lu}(?:\p{L}|['’-](?=\p{L}{2}))+"  # without the ending of "Smith's"
_HEX = "[0-9A-Fa-f]{1,4}"
PATTERNS = (
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)",
    rf"(?<![\p{{L}}\d:])(?=[A-Fa-f]*\d)(?:(?:{_HEX}:){{7}}{_HEX}|[0-9A-Fa-f]{{3,4}}(?::{_HEX}){{0,6}}::(?:{_HEX}(?::{_HEX}){{0,5}})?)(?![\p{{L}}\d:])",
    r"(?<![\p{L}\d])[A-Z]{2}\d\d(?=(?:[ A-Z]{0,8}\d){9})(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\d])",
    r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)",
    r"(?<![\p{L}\d])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)",
    r"(?<![\p{L}\d])\d{3}-\d{2}-\d{4}(?![\p{L}\d])",
    rf"(?<![\p{{L}}\d+])(?<!\d[.,/:-])(?:{_NATIONAL})(?![\p{{L}}\d]|[.,/:-]\d)",
    r"(?<![\p{L}\d])\d(?:[ -]?\d){12,18}(?![\p{L}\d])",
    r"(?<![\p{L}\d])(?=[A-Fa-f]*\d)[0-9A-Fa-f]{24,}(?![\p{L}\d])",
    rf"(?<!\p{{L}})(?:{_TITLE})+(?:{_PARTICLE}){{0,3}}{_NAME}(?: (?:{_PARTICLE}){{0,3}}{_NAME})?",
)
PATTERN = "|".join(PATTERNS)
# Cheap to look for, and part of every match.
HINT = rf"\d|@|{_TITLE}(?:\p{{Lu}}|{_PARTICLE})"

GIVEN_NAMES = {
    ("latin", "f"): "Anna Clara Elena Ida Julia Laura Maria Nora Paula Rosa Sofia Vera".split(),
    ("latin", "m"): "Adam Bruno David Felix Hugo Jonas Leo Martin Oscar Paul Simon Victor".split(),
    ("cyrillic", "f"): "Анна Вера Дарья Елена Ирина Мария Ольга Софья".split(),
    ("cyrillic", "m"): "Антон Борис Виктор Денис Иван Олег Павел Фёдор".split(),
    ("greek", "f"): "Άννα Ελένη Ειρήνη Ζωή Μαρία Σοφία".split(),
    ("greek", "m"): "Ανδρέας Γιώργος Δημήτρης Νίκος Πέτρος Στέφανος".split(),
}
SYLLABLES = {
    "latin": "ba be do fa ga hel ka lin mar ner os pel ro sen tal ven".split(),
    "cyrillic": "ба бе до фа га хел ка лин мар нер ос пел ро сен тал вен".split(),
    "greek": "βα βε δο φα γα χελ κα λιν μαρ νερ οσ πελ ρο σεν ταλ βεν".split(),
}
# Numbers are dealt out in order when the corpus holds more than one in so many
# of those with the same length and first digit.
CROWDED = 10


def _script(word: Column) -> Column:
    return (
        F.when(word.rlike(r"\p{IsCyrillic}"), "cyrillic").when(word.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")
    )


def _parts(raw: Column) -> Column:
    """The values of a match, in order: (kind, value, shape, prefix).  ``value``
    is the same for every way to write it; ``shape`` is how it was written."""

    def part(kind, value: Column, shape: Column, prefix: Column) -> Column:
        kind = F.lit(kind) if isinstance(kind, str) else kind
        return F.struct(kind.alias("kind"), value.alias("value"), shape.alias("shape"), prefix.alias("prefix"))

    digits = F.regexp_replace(raw, r"\D", "")
    none = F.lit("")
    # Particles stay: those before the only name with the title, others between both names.
    title = F.regexp_extract(raw, rf"^(?:{_TITLE})+(?:{_PARTICLE})*", 0)
    names = F.split(F.substr(raw, F.length(title) + 1), " ")
    given, family = F.get(names, F.lit(0)), F.element_at(names, -1)
    female = title.rlike(rf"(?<!\p{{L}})(?:{FEMALE_TITLES})(?!\p{{L}})")
    male = title.rlike(rf"(?<!\p{{L}})(?:{MALE_TITLES})(?!\p{{L}})")
    gender = F.when(female | (~male & given.rlike("(?:[aаяαάηή]|ie)$")), "f").otherwise("m")
    between = F.concat(F.lit(" "), F.array_join(F.transform(F.slice(names, 2, F.size(names) - 2), lambda x: F.concat(x, F.lit(" "))), ""))
    of_family = lambda prefix: part(F.concat_ws("-", F.lit("family"), _script(family)), F.lower(family), family, prefix)
    of_given = part(F.concat_ws("-", F.lit("given"), _script(given), gender), F.lower(given), given, title)
    return (
        F.when(raw.contains("@"), F.array(part("email", F.lower(raw), raw, none)))
        .when(raw.rlike(r"^\d+(?:\.\d+){3}$"), F.array(part("ip", raw, raw, none)))
        .when(raw.rlike("^[0-9A-Fa-f]+:"), F.array(part("ip6", F.lower(raw), raw, none)))
        .when(raw.rlike(r"^[0-9A-Fa-f]{24,}$"), F.array(part("key", F.lower(raw), raw, none)))
        .when(raw.rlike(r"^(?:[\d+(]|[A-Z]{2}\d)"), F.array(part("number", digits, raw, none)))
        .when(F.size(names) > 1, F.array(of_given, of_family(between)))
        .otherwise(F.array(of_family(title)))
    )


def _surrogate(key: str) -> Column:
    """The surrogate of ``kind`` and ``value`` at the given ``attempt``: for
    numbers the digits alone."""
    kind, value, attempt = F.col("kind"), F.col("value"), F.col("attempt")
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, value, attempt), 256)
    digits = F.translate(digest, "abcdef", "246813")
    letters = F.translate(digest, "0123456789abcdef", "abdeghiklmnoprst")
    byte = lambda k: F.conv(F.substring(digest, 2 * k + 1, 2), 16, 10).cast("int")
    choose = lambda options, k: F.get(F.array(*map(F.lit, options)), byte(k) % len(options))

    def syllables(script: str, count: Column) -> Column:
        options = F.array(*map(F.lit, SYLLABLES[script]))
        picked = F.split(F.substr(digest, F.lit(3), count), "")
        return F.array_join(F.transform(picked, lambda x: F.get(options, F.conv(x, 16, 10).cast("int"))), "")

    surrogate = (
        F.when(kind == "email", F.concat(F.substring(letters, 1, 10), F.lit("."), F.substring(digits, 11, 2), F.lit("@example.org")))
        .when(kind == "ip", F.concat_ws(".", *[byte(k) % 254 + 1 for k in range(4)]))
        .when(kind == "ip6", F.concat_ws(":", F.concat(F.lit("fd"), F.substring(digest, 1, 2)), *[F.substring(digest, 4 * k, 4) for k in range(1, 8)]))
        .when(kind == "key", F.substr(F.repeat(digest, F.ceil(F.length(value) / 64).cast("int")), F.lit(1), F.length(value)))
        .when(kind == "number", F.concat(F.substring(value, 1, 1), F.substr(digits, F.lit(2), F.length(value) - 1)))
    )
    for (script, gender), options in GIVEN_NAMES.items():
        made = F.concat(choose(options, 0), syllables(script, 2 * attempt))
        surrogate = surrogate.when(kind == f"given-{script}-{gender}", made)
    for script in SYLLABLES:
        surrogate = surrogate.when(kind == f"family-{script}", F.initcap(syllables(script, attempt + 4)))
    return surrogate


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate) for distinct (kind, value) rows: no surrogate
    occurs twice within a kind, and none is a value of the corpus, unless the
    corpus holds too many numbers of one length to leave a free one for each.
    Even then no number stays as it is."""
    staging = Staging(values.sparkSession, "surrogates")
    known = staging.write(values)
    length, first_digit = F.length("value").alias("length"), F.substring("value", 1, 1).alias("first_digit")
    crowded = staging.write(
        known.where("kind = 'number'")
        .groupBy(length, first_digit)
        .agg(F.count(F.lit(1)).alias("taken"))
        .where(CROWDED * F.col("taken") > F.pow(F.lit(10.0), F.col("length") - 1))
    )
    if crowded.isEmpty():
        return _drawn_surrogates(known, key, staging)
    in_crowd = (length == crowded["length"]) & (first_digit == crowded["first_digit"]) & (F.col("kind") == "number")
    dealt = _dealt_numbers(known.join(F.broadcast(crowded), in_crowd, "left_semi"), crowded, key, staging)
    others = staging.write(known.join(F.broadcast(crowded), in_crowd, "left_anti"))
    return _drawn_surrogates(others, key, staging).union(dealt)


def _dealt_numbers(numbers: DataFrame, crowded: DataFrame, key: str, staging: Staging) -> DataFrame:
    """Surrogates for all numbers of the ``crowded`` lengths and first digits.

    Of each length and first digit all possible numbers are put in a keyed
    order, free ones before those of the corpus.  Each number of the corpus
    takes the one that stands as many places before it as there are free ones,
    or one place before it, in a circle, when none is free."""
    group = ["length", "first_digit"]
    block = 1000
    possible = (
        crowded.select(*group, F.explode(F.sequence(F.lit(0), F.ceil(F.pow(F.lit(10.0), F.col("length") - 1) / block) - 1)).alias("block"))
        .repartition("length", "first_digit", "block")
        .select(*group, "block", F.explode(F.sequence(F.lit(0), F.lit(block - 1))).alias("in_block"))
        .select(*group, (F.col("in_block") + block * F.col("block")).alias("rest"))
        .where(F.col("rest") < F.pow(F.lit(10.0), F.col("length") - 1))
        .select(*group, F.concat("first_digit", F.lpad(F.col("rest").cast("string"), F.col("length") - 1, F.lit("0"))).alias("value"))
    )
    real = F.col("real").isNotNull()
    marked = possible.join(numbers.select("value", F.lit(True).alias("real")), "value", "left").withColumn("real", real)
    order = [*map(F.col, group), F.col("real"), F.sha2(F.concat_ws("|", F.lit(key), "value"), 256)]
    placed = staging.write(with_global_position(marked, order, "place"))
    sizes = placed.groupBy(*group).agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("size"), F.count_if(~F.col("real")).alias("free")
    )
    back = F.greatest("free", F.lit(1))
    taken = F.col("first") + F.pmod(F.col("place") - F.col("first") - back, F.col("size"))
    wanted = placed.where("real").join(F.broadcast(staging.write(sizes)), group).select("value", taken.alias("place"))
    return wanted.join(placed.select("place", F.col("value").alias("surrogate")), "place").select(
        F.lit("number").alias("kind"), "value", "surrogate"
    )


def _drawn_surrogates(known: DataFrame, key: str, staging: Staging) -> DataFrame:
    current = known.withColumn("attempt", F.lit(0))
    while True:
        made = staging.write(current.withColumn("surrogate", _surrogate(key)))
        folded = F.lower("surrogate").alias("folded")
        first = made.groupBy("kind", folded).agg(F.min("value").alias("owner"))
        real = known.select("kind", F.col("value").alias("folded"), F.lit(True).alias("real"))
        checked = staging.write(
            made.select("*", folded).join(first, ["kind", "folded"]).join(real, ["kind", "folded"], "left").select(
                "kind", "value", "attempt", "surrogate", (F.col("real").isNotNull() | (F.col("owner") != F.col("value"))).alias("clash")
            )
        )
        if checked.where("clash").isEmpty():
            return checked.select("kind", "value", "surrogate")
        current = checked.select("kind", "value", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))


def _written_like(shape: Column, surrogate: Column) -> Column:
    """The surrogate in the format of the original."""

    def digit(at: Column) -> Column:
        sign = F.substr(shape, at, F.lit(1))
        seen = F.length(F.regexp_replace(F.substr(shape, F.lit(1), at), r"\D", ""))
        return F.when(sign.rlike(r"\d"), F.substr(surrogate, seen, F.lit(1))).otherwise(sign)

    number = F.array_join(F.transform(F.sequence(F.lit(1), F.length(shape)), digit), "")
    capitals = (shape == F.upper(shape)) & (shape != F.lower(shape))
    return F.when(F.col("kind") == "number", number).when(capitals, F.upper(surrogate)).otherwise(surrogate)


def _mentions(gap: Column, names: Column) -> Column:
    """The text with surrogates for all names that the map ``names`` holds."""

    def mention(before: Column, name: Column) -> Column:
        surrogate = F.try_element_at(names, F.lower(name))
        capitals = (name == F.upper(name)) & (F.length(name) > 1)
        styled = F.when(capitals, F.upper(surrogate)).otherwise(surrogate)
        return F.concat(before, F.coalesce(styled, name, F.lit("")))

    words = F.regexp_extract_all(gap, F.lit(_NAME), F.lit(0))
    return F.array_join(F.zip_with(F.split(gap, _NAME, -1), words, mention), "")


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text_col``; all rows and columns are kept.

    ``key`` is the secret that surrogates depend on; the same key gives the
    same surrogates for the same corpus.  A name found after a title is replaced
    wherever the same text has it with a capital letter, so an ordinary word that is
    spelled like it ("Brown") goes as well.  Texts without personal data, empty
    and NULL texts stay as they are."""
    staging = Staging(docs.sparkSession, "personal-data")
    text = docs[f"`{text_col}`"]
    has_any = F.coalesce(text.rlike(HINT) & text.rlike(PATTERN), F.lit(False))
    text_key = F.md5(text)
    found = (
        docs.where(has_any)
        .select(text_key.alias("text_key"), F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)).alias("found"))
        .groupBy("text_key")
        .agg(F.first("found").alias("found"))
    )
    parts = staging.write(
        found.select("text_key", F.posexplode("found").alias("at", "raw"))
        .select("text_key", "at", F.posexplode(_parts(F.col("raw"))).alias("part", "of"))
        .select("text_key", "at", "part", "of.*")
    )
    surrogates = assign_surrogates(parts.select("kind", "value").distinct(), key)
    known = staging.write(parts.join(surrogates, ["kind", "value"]))
    names = (
        known.where("kind like 'given-%' or kind like 'family-%'")
        .groupBy("text_key", "value")
        .agg(F.min("surrogate").alias("surrogate"))
        .groupBy("text_key")
        .agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("_names"))
    )
    pieces = known.select(
        "text_key", "at", "part", F.concat("prefix", _written_like(F.col("shape"), F.col("surrogate"))).alias("piece")
    )
    in_order = lambda *key: F.sort_array(F.collect_list(F.struct(*key)))
    replaced = staging.write(
        pieces.groupBy("text_key", "at")
        .agg(in_order("part", "piece").alias("pieces"))
        .select("text_key", "at", F.array_join(F.col("pieces.piece"), "").alias("piece"))
        .groupBy("text_key")
        .agg(in_order("at", "piece").alias("pieces"))
        .join(names, "text_key", "left")
        .select(F.col("text_key").alias("_text_key"), F.col("pieces.piece").alias("_pieces"), "_names")
    )
    between = F.split(text, PATTERN, -1)
    rebuilt = F.array_join(
        F.zip_with(
            between,
            replaced["_pieces"],
            lambda gap, piece: F.concat(
                F.when(replaced["_names"].isNull(), gap).otherwise(_mentions(gap, replaced["_names"])),
                F.coalesce(piece, F.lit("")),
            ),
        ),
        "",
    )
    others = [docs[f"`{c}`"] for c in docs.columns]
    changed = docs.where(has_any).join(replaced, text_key == replaced["_text_key"]).select(
        *[rebuilt.alias(c) if c == text_col else column for c, column in zip(docs.columns, others)]
    )
    return docs.where(~has_any).union(changed)
