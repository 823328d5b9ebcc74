"""Replacement of personal data by surrogates, with DataFrame functions only.

Every entity gets a surrogate drawn with a secret key: the same entity the same one everywhere,
different entities different ones. Surrogates keep the type, the format and, for names, gender and
script. First names and surnames are entities of their own. Once a title gives a person away, every
mention of the name's parts in the same text is replaced, so a text stays coherent.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.storage import stored

#: Titles that come before a name and tell its gender and script.
TITLES = {
    ("f", "latin"): ["Mrs", "Ms", "Miss", "Madame", "Mme", "Frau", "Señora", "Sra"],
    ("m", "latin"): ["Mr", "Monsieur", "Herr", "Señor", "Sr"],
    ("f", "cyrillic"): ["Госпожа", "Г-жа"],
    ("m", "cyrillic"): ["Господин", "Г-н"],
    ("any", "latin"): ["Dr", "Prof", "Professor"],
    ("any", "cyrillic"): ["Доктор", "Профессор"],
}
#: First names of surrogates.
FIRST_NAMES = {
    ("f", "latin"): ["Anna", "Clara", "Emma", "Julia", "Laura", "Maria", "Nora", "Sara"],
    ("m", "latin"): ["Adam", "Daniel", "Felix", "Leo", "Martin", "Oscar", "Simon", "Victor"],
    ("f", "cyrillic"): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Юлия"],
    ("m", "cyrillic"): ["Антон", "Борис", "Виктор", "Денис", "Иван", "Олег", "Павел", "Роман"],
    ("any", "latin"): ["Alex", "Chris", "Jo", "Kim", "Robin", "Sam"],
    ("any", "cyrillic"): ["Валя", "Женя", "Саша", "Шура"],
}
#: Syllables that surnames of surrogates are made of.
SYLLABLES = {"latin": ["ba", "den", "fi", "gor", "kel", "lo", "mar", "nis"], "cyrillic": ["ба", "ден", "фи", "гор", "кел", "ло", "мар", "нис"]}

_TITLE = "(?:" + "|".join(t for titles in TITLES.values() for t in titles) + ")"
#: A capitalized word without the 's of a genitive.
_WORD = r"\p{Lu}\p{L}*+(?:['’-](?!s(?!\p{L}))\p{L}++)*+"
_NAME_PART = rf"(?!{_TITLE}(?!\p{{L}})|\p{{Lu}}\.){_WORD}"
#: Initials between title and name.
_INITIALS = r"(?:\p{Lu}\.\s){0,2}"
_WORDS = rf"(?<![\p{{L}}\d]){_WORD}(?:\s{_WORD})*+"
#: What counts as an entity. The first pattern that fits at a place of a text decides. A secret without
#: letters and digits is masked already.
PATTERNS = {
    "e-mail address": r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9][A-Za-z0-9-]*+(?:\.[A-Za-z0-9-]++)+",
    "password or token": r"(?<=\bpassword=|\btoken=)(?=[^\s\"'\p{L}\p{N}]*+[\p{L}\p{N}])[^\s\"']++|(?<=\btoken = \")[^\s\"]++|\bAKIA[0-9A-Z]{16}\b",
    "IP address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)",
    "phone number": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<![\d(])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)",
    "card number": r"(?<!\d)(?:\d{13,19}|\d{4} \d{4} \d{4} \d{1,7}|\d{4}-\d{4}-\d{4}-\d{1,7})(?!\d)",
    "social security number": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "name after a title": rf"(?=\p{{Lu}})(?<=(?<!\p{{L}}){_TITLE}\.?\s{_INITIALS}){_NAME_PART}(?:\s{_NAME_PART}){{0,2}}",
}
ENTITY = "|".join(PATTERNS.values())
#: A cheap test that every text with an entity passes: digits, @, = or a title before a capital letter.
_MAYBE = rf"[0-9@=]|(?=[{''.join(sorted({t[0] for titles in TITLES.values() for t in titles}))}]){_TITLE}\.?\s\p{{Lu}}|AKIA"
#: Characters that replace those of a kind, most special kind first.
ALPHABETS = {
    "[0-9]": "0123456789",
    "[a-z]": "abcdefghijklmnopqrstuvwxyz",
    "[A-Z]": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    r"[\p{IsCyrillic}&&\p{Ll}]": "абвгдежзийклмнопрстуфхцчшщъыьэюя",
    r"[\p{IsCyrillic}&&\p{Lu}]": "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
    r"\p{N}": "0123456789",
    r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
}
#: Draws after which surrogates grow longer, as all of the entity's own length may be taken.
SAME_LENGTH = 3
#: Beginnings that a surrogate keeps: country code, key prefix, first digit of a card.
_FIXED = r"^(?:\+\d{1,3}(?=\D)|AKIA|\d(?=\d{12}))"


def _draw(key: str, attempt: int, entity: Column, place: Column | int, choices: int | Column) -> Column:
    """A number below ``choices``, always the same for the same key, attempt, entity and place."""
    place = F.lit(place) if isinstance(place, int) else place
    return F.pmod(F.xxhash64(F.lit(key), F.lit(attempt), entity, place), F.lit(choices)).cast("int")


def _same_format(text: Column, key: str, attempt: int) -> Column:
    """Digits for digits and letters for letters of the same case and script; hexadecimal text stays hexadecimal."""
    is_hex = text.rlike("^[0-9a-f]{8,}$")

    def one(c: Column, i: Column) -> Column:
        made = F.when(is_hex & c.rlike("[a-f]"), F.substring(F.lit("abcdef"), _draw(key, attempt, text, i, 6) + 1, F.lit(1)))
        for kind, choices in ALPHABETS.items():
            made = made.when(c.rlike(kind), F.substring(F.lit(choices), _draw(key, attempt, text, i, len(choices)) + 1, F.lit(1)))
        return made.otherwise(c)

    further = [_draw(key, attempt, text, -i, 10).cast("string") for i in range(SAME_LENGTH, attempt + 1)]
    return F.concat(F.array_join(F.transform(F.split(text, ""), one), ""), *further)


def _surrogate(kind: Column, entity: Column, key: str, attempt: int) -> Column:
    """The ``attempt``-th draw for an entity of a kind."""

    def pick(choices: list[str], place: int) -> Column:
        return F.get(F.array(*map(F.lit, choices)), _draw(key, attempt, entity, place, len(choices)))

    octets = [_draw(key, attempt, entity, i, 256).cast("string") for i in range(3)]
    mailbox = _same_format(F.regexp_extract(entity, "^[^@]+", 0), key, attempt)
    # The domain decides, too: the same mailbox of two domains is two entities.
    made = F.when(kind == "email", F.concat(mailbox, F.lit("@mail"), _draw(key, attempt, entity, 0, 1000).cast("string"), F.lit(".example.com")))
    made = made.when(kind == "ip", F.concat_ws(".", F.lit("10"), *octets))
    syllables = {script: F.concat(*[pick(choices, i) for i in range(4 + attempt)]) for script, choices in SYLLABLES.items()}
    for script, surname in syllables.items():
        made = made.when(kind == f"surname {script}", F.initcap(surname))
    for (gender, script), first in FIRST_NAMES.items():
        # The list is short: later draws put syllables before a name, whose ending tells the gender.
        name = F.initcap(F.concat(syllables[script], F.lower(pick(first, -1)))) if attempt else pick(first, -1)
        made = made.when(kind == f"name {gender} {script}", name)
    return made.otherwise(F.concat(F.regexp_extract(entity, _FIXED, 0), _same_format(F.regexp_replace(entity, _FIXED, ""), key, attempt)))


def _kind(entity: Column, before: Column) -> Column:
    """How to draw a surrogate for an entity; ``before`` is the text in front of it."""
    kind = F.when(entity.contains("@"), "email").when(entity.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "ip")
    is_name, further = entity.rlike(rf"^{_WORD}(?:\s{_WORD})*$"), "|".join(t for (gender, _), titles in TITLES.items() if gender == "any" for t in titles)
    for (gender, script), titles in TITLES.items():
        before_name = rf"(?<!\p{{L}})(?:{'|'.join(titles)})\.?\s(?:(?:{further})\.?\s){{0,3}}{_INITIALS}$"
        kind = kind.when(is_name & before.rlike(before_name), f"name {gender} {script}")
    return kind.otherwise("code")


def _parts(places: DataFrame) -> DataFrame:
    """``places`` with a row for each part of a name; the last part is the surname."""
    parts = F.when(F.col("kind").startswith("name "), F.split("entity", r"\s")).otherwise(F.array("entity"))
    is_last = F.col("kind").startswith("name ") & (F.col("i") == F.size("parts") - 1)
    kind = F.when(is_last, F.concat(F.lit("surname "), F.substring_index("kind", " ", -1))).otherwise(F.col("kind"))
    return places.withColumn("parts", parts).select("text_key", "kind", "parts", F.posexplode("parts").alias("i", "entity")).select("text_key", "entity", kind.alias("kind"))


def _renamed(words: Column) -> Column:
    """Capitalized words with the parts of known names replaced."""
    return F.array_join(F.transform(F.split(words, r"(?<=\s)|(?=\s)"), lambda x: F.coalesce(F.element_at("names", x), x)), "")


def _with_mentions_renamed(text: Column) -> Column:
    """The text between entities with all further mentions of known names replaced."""
    words = F.regexp_extract_all(text, F.lit(_WORDS), F.lit(0))
    pieces = F.transform(F.split(text, _WORDS), lambda part, i: F.concat(part, F.coalesce(_renamed(F.get(words, i)), F.lit(""))))
    return F.when(F.size("names") > 0, F.array_join(pieces, "")).otherwise(text)


def surrogate_map(found: DataFrame, key: str) -> DataFrame:
    """A ``surrogate`` for every distinct ``entity`` of ``found`` (``entity``, ``kind``).

    A draw that equals another entity's surrogate, or any entity that occurs in the texts, is drawn
    again, so different entities stay different and no surrogate points to a real one.
    """
    entities = stored(found.groupBy("entity").agg(F.min("kind").alias("kind")), "entities")
    rest, done = entities, []
    for attempt in count():
        taken = reduce(DataFrame.union, [x.select("surrogate") for x in done], entities.select(F.col("entity").alias("surrogate")))
        drawn = rest.withColumn("surrogate", _surrogate(F.col("kind"), F.col("entity"), key, attempt))
        free = drawn.join(taken, "surrogate", "left_anti")
        done.append(stored(free.groupBy("surrogate").agg(F.min("entity").alias("entity")), "surrogates"))
        rest = stored(rest.join(done[-1], "entity", "left_anti"), "entities-left")
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, done)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with its columns, personal data in ``text`` replaced, and ``replaced``, the number of places.

    ``key`` is the secret that surrogates are drawn with. Texts without entities stay as they are,
    null texts too. Repeated rows are treated alike; extra columns are kept.
    """
    names = docs.drop("replaced").columns
    text = F.col("text")
    has_entity = F.coalesce(text.rlike(_MAYBE) & text.rlike(ENTITY), F.lit(False))
    clean = docs.drop("replaced").where(~has_entity).withColumn("replaced", F.lit(0))
    dirty = docs.where(has_entity).select(
        F.struct(*names).alias("row"), F.sha2("text", 256).alias("text_key"),
        F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)).alias("entities"), F.split("text", ENTITY).alias("between"),
    )
    places = dirty.select("text_key", F.posexplode("entities").alias("i", "entity"), "between").select(
        "text_key", "entity", _kind(F.col("entity"), F.substring(F.get("between", F.col("i")), -60, 60)).alias("kind")
    )
    places = stored(_parts(places).distinct(), "entity-places")
    pairs = places.groupBy("text_key", "entity").agg(F.max(F.col("kind").rlike("^(sur)?name ")).alias("is_name")).join(surrogate_map(places, key), "entity")
    pair = F.struct("entity", "surrogate")
    known = pairs.groupBy("text_key").agg(
        F.map_from_entries(F.collect_list(pair)).alias("known"), F.map_from_entries(F.collect_list(F.when(F.col("is_name"), pair))).alias("names")
    )

    def replaced(part: Column, i: Column) -> Column:
        entity = F.get("entities", i)
        return F.concat(_with_mentions_renamed(part), F.coalesce(F.element_at("known", entity), _renamed(entity), F.lit("")))

    pieces = F.transform("between", replaced)
    found = F.flatten(F.transform("between", lambda part: F.regexp_extract_all(part, F.lit(_WORDS), F.lit(0))))
    mentions = F.when(F.size("names") > 0, F.size(F.filter(found, lambda words: _renamed(words) != words))).otherwise(0)
    return clean.unionByName(
        dirty.join(known, "text_key").select(
            *[F.array_join(pieces, "").alias("text") if x == "text" else F.col("row")[x].alias(x) for x in names],
            (F.size("entities") + mentions).alias("replaced"),
        )
    )
