"""Replacing personal data and secrets by invented values of the same kind.

Every distinct entity gets one surrogate throughout the corpus, derived from a
secret key, so mentions that meant the same person or account still do. It has
the entity's form: digits stay digits, capitals stay capitals, card numbers
keep a valid check digit, and names keep their gender and script. Surrogates are
checked against each other and against all entities found; one that is taken
is drawn again, and made longer if that happens repeatedly.
"""

from __future__ import annotations

import hmac
import ipaddress
import itertools
import re
import secrets
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from bizlens.sources.tables import fresh_dir, write_table

#: Titles tell a name's gender, unless anyone may have them.
MALE = ("Mr", "Mister", "Sir", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Господин", "Κύριος")
FEMALE = ("Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Mlle", "Señora", "Señorita", "Sra", "Srta", "Госпожа", "Κυρία")
ANYONE = ("Dr", "Doctor", "Prof", "Professor")
# looking at the first letter before all titles saves much time
_INITIAL = "(?=[" + "".join(sorted({title[0] for title in MALE + FEMALE + ANYONE})) + "])"
_TITLE = "|".join(sorted(MALE + FEMALE + ANYONE, key=len, reverse=True))

#: A text without a match holds nothing to replace; this is much quicker than looking for entities.
HINT = (r"@|[0-9](?:[ .-]?[0-9]){2}|[0-9a-fA-F]{32}|AKIA|gh[opsru]_|:[0-9a-fA-F]{0,4}:[0-9a-fA-F]"
        r"|(?i:passw|pwd|api[_-]?key|(?:access|auth)[_-]?token|secret[_-]?key)|(?:^|\P{L})" + _INITIAL + "(?:" + _TITLE + r")\P{L}")

_GAP = r"[^\w()+]{0,5}"  # phone numbers may have marks between their parts
_NAME = r"[^\W\d_]+(?:[-'’][^\W\d_]+)*"
PATTERN = re.compile(rf"""
    (?P<email>[\w.+-]*\w@[\w-]+(?:\.[\w-]+)+)
  | (?P<secret>(?<![0-9A-Za-z])(?:AKIA[0-9A-Z]{{16}}|gh[opsru]_[0-9A-Za-z]{{20,}}|[0-9a-fA-F]{{32,}})(?![0-9A-Za-z]))
  | (?i:passw(?:or)?d|pwd|api[_-]?key|(?:access|auth)[_-]?token|secret[_-]?key)["']?\s*[=:]\s*["']?(?P<password>[^\s"']{{4,}})
  | (?P<address>(?<![\w.])\d{{1,3}}(?:\.\d{{1,3}}){{3}}(?![\w]|\.\d)
      |(?<![\w:.])[0-9a-fA-F]{{0,4}}(?::[0-9a-fA-F]{{0,4}}){{2,7}}(?![\w:]))
  | (?P<card>(?<![\w.+-])\d(?:[ -]?\d){{12,18}}(?![\w-]))
  | (?P<id>(?<![\w.-])\d{{3}}-\d{{2}}-\d{{4}}(?![\w-]))
  | (?P<phone>(?=[(+\d])(?:(?:(?<!\w)\+\d{{1,3}}{_GAP})?\(\d{{2,4}}\){_GAP}\d{{3}}[ .-]?\d{{3,4}}(?!\w)
      |(?<!\w)\+\d{{1,3}}(?:[ .-]?\d{{2,4}}){{2,5}}(?!\w)|(?<!\w)\+\d(?:[ .-]?\d){{7,14}}(?!\w)
      |(?<![\w.,-])(?:1[ .-])?\d{{3}}(?P<mark>[.-])\d{{3}}(?P=mark)\d{{4}}(?![\w-]|[.,]\d)
      |(?<![\w.,-])[2-9]\d{{9}}(?![\w-]|[.,]\d)
      |(?<![\w.,-])(?=0\d(?:[ -]?\d){{7,10}}(?![ -]?\d|\w))0\d{{1,4}}(?:[ -]\d{{3,8}}){{1,2}}(?![\w-]|[.,]\d)))
  | (?P<person>(?<!\w){_INITIAL}(?P<title>(?:{_TITLE})(?:\.?\s+(?:{_TITLE})(?!\w))*)\.?\s+(?P<names>{_NAME}(?:\s(?!(?:{_TITLE})\b){_NAME}){{0,3}}))
""", re.VERBOSE)

_LETTERS = re.compile(r"[^\W\d_]+")
_WORD = re.compile(r"(?<!\w)[^\W\d_]{2,}(?!\w)")

_LATIN, _CYRILLIC, _GREEK = "latin", "cyrillic", "greek"
#: Consonants, vowels, and how given names of women, men and anyone end, by script.
_SOUNDS = {
    _LATIN: ("bdfgklmnprstv", "aeiou", "ina", "on", "is"),
    _CYRILLIC: ("бвгдзклмнпрст", "аеиоу", "ина", "он", "ис"),
    _GREEK: ("βγδζκλμνπρστφ", "αεηιο", "ινα", "ων", "ις"),
}
#: Kinds of names: given names by gender, and surnames.
NAMES = ("female", "male", "given", "surname")

#: Access keys begin with four fixed characters.
_KEYS = ("AKIA", "ghp_", "gho_", "ghu_", "ghs_", "ghr_")
#: What stands for the marks of a password.
_MARKS = "!#$%&*+-=?^_~"
#: Draws in an entity's own length; each further one is a character or syllable longer.
SAME_LENGTH = 3

Entity = tuple[str, str]


def _script(text: str) -> str:
    return _CYRILLIC if "Ѐ" <= text[0] <= "ӿ" else _GREEK if "Ͱ" <= text[0] <= "Ͽ" else _LATIN


def _person(match: re.Match) -> list[tuple[int, int, Entity]]:
    """The given names and the surname after a title; a single name is a surname.

    Names joined by a hyphen are one each. A single letter before an apostrophe
    belongs to the name's form and stays.
    """
    titles = set(re.findall(r"\w+", match["title"]))
    gender = "female" if titles & set(FEMALE) else "male" if titles & set(MALE) else "given"
    words = list(itertools.takewhile(lambda w: w[0][0].isupper(), re.finditer(r"\S+", match["names"])))
    start = match.start("names")
    found = []
    for k, word in enumerate(words):
        kind = "surname" if k == len(words) - 1 else gender
        found += [(start + word.start() + part.start(), start + word.start() + part.end(), (kind, part[0].lower()))
                  for part in _LETTERS.finditer(word[0]) if len(part[0]) > 1 or word[0][part.end():part.end() + 1] not in ("'", "’")]
    return found


def _is_address(text: str) -> bool:
    """Times and names in code look a little like addresses of the longer kind."""
    if "." in text:
        return True
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return any(c.isdigit() for c in text) and len(text) > 3


def _with_untitled(text: str, found: list[tuple[int, int, Entity]]) -> list[tuple[int, int, Entity]]:
    """Add the mentions without a title of the names found in a text: whole, capitalised words, but no initials."""
    names: dict[str, Entity] = {}
    for *_, entity in found:
        if entity[0] in NAMES and names.get(entity[1], ("given",))[0] == "given":
            names[entity[1]] = entity
    if not names:
        return found
    # someone with a doctor's title may have another one elsewhere
    found = [(a, b, names[e[1]] if e[0] == "given" else e) for a, b, e in found]
    out, at = [], 0
    for start, end, entity in [*found, (len(text), len(text), None)]:
        out += [(w.start(), w.end(), names[w[0].lower()]) for w in _WORD.finditer(text, at, start)
                if w[0][0].isupper() and w[0].lower() in names]
        if entity:
            out.append((start, end, entity))
        at = end
    return out


def find_entities(text: str) -> list[tuple[int, int, Entity]]:
    """(start, end, (kind, value)) of all entities; spellings of one entity share a value.

    A name counts wherever it stands in a text that has it after a title.
    """
    found = []
    for match in PATTERN.finditer(text):
        kind = next(k for k in ("email", "secret", "password", "address", "card", "id", "phone", "person") if match[k] is not None)
        if kind == "person":
            found += _person(match)
            continue
        value = match[kind]
        if kind == "address" and not _is_address(value):
            continue
        if kind in ("card", "id", "phone"):
            value = re.sub(r"\D", "", value)
            if kind == "phone":
                value = value[-10:]  # with or without a country code, it is the same line
        elif kind in ("email", "address") or kind == "secret" and not value.startswith(_KEYS):
            value = value.lower()
        found.append((match.start(kind), match.end(kind), (kind, value)))
    return _with_untitled(text, found)


def _draws(key: bytes, entity: Entity, attempt: int) -> Iterator[int]:
    """Endless keyed random numbers below 2**32."""
    block = 0
    while True:
        digest = hmac.digest(key, "\0".join([*entity, str(attempt), str(block)]).encode(), "sha256")
        for k in range(0, 32, 4):
            yield int.from_bytes(digest[k:k + 4], "big")
        block += 1


def _luhn(digits: str) -> int:
    """The check sum of a card number; 0 for valid ones."""
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10


def surrogate(key: bytes, entity: Entity, attempt: int = 0) -> str:
    """The replacement of an entity's value; another ``attempt`` gives another one."""
    kind, value = entity
    draws = _draws(key, entity, attempt)
    longer = max(0, attempt + 1 - SAME_LENGTH)
    pick = lambda choices: choices[next(draws) % len(choices)]
    if kind in NAMES:
        consonants, vowels, female, male, given = _SOUNDS[_script(value)]
        stem = "".join(pick(consonants) + pick(vowels) for _ in range(3 + longer)) + pick(consonants)
        return stem + {"female": female, "male": male, "given": given, "surname": pick(vowels) + pick(consonants)}[kind]
    if kind == "address" and ":" in value:
        return re.sub("[0-9a-f]", lambda _: pick("123456789abcdef"), value)
    if kind == "address":
        return ".".join(str(1 + next(draws) % 254) for _ in range(4))
    if kind != "secret":  # access keys have a fixed length, and there are more than enough
        value = "0" * longer + value
    kept = {"email": value.rfind("."), "secret": len(value)}.get(kind, len(value))
    hexadecimal = kind == "secret" and not value.startswith(_KEYS)
    out = []
    for k, c in enumerate(value):
        if k >= kept or kind == "secret" and value.startswith(_KEYS) and k < 4:
            out.append(c)
        elif hexadecimal:
            out.append(pick("0123456789abcdef"))
        elif c.isdigit():
            out.append(pick("0123456789"))
        elif c.isalpha():
            letter = pick("".join(_SOUNDS[_script(c)][:2]))
            out.append(letter.upper() if c.isupper() else letter)
        elif kind == "password":
            out.append(pick(_MARKS))
        else:
            out.append(c)
    if kind == "card" and _luhn(value) == 0:
        out[-1] = str((int(out[-1]) - _luhn("".join(out))) % 10)
    return "".join(out)


def _in_form_of(mention: str, kind: str, value: str) -> str:
    """A surrogate written the way the mention was."""
    if kind in ("card", "id", "phone"):
        digits = iter(value)
        extra = sum(c.isdigit() for c in mention) - 10 if kind == "phone" else 0  # a country code stays
        out = []
        for c in mention:
            if c.isdigit() and extra > 0:
                extra -= 1
                out.append(c)
            else:
                out.append(next(digits) if c.isdigit() else c)
        return "".join([*out, *digits])
    if mention.isupper() and kind != "address":
        return value.upper()
    return value.capitalize() if kind in NAMES else value


def replace_entities(text: str, values: dict[Entity, str]) -> str:
    """Put each entity's surrogate in its place."""
    out, at = [], 0
    for start, end, entity in find_entities(text):
        out += [text[at:start], _in_form_of(text[start:end], entity[0], values[entity])]
        at = end
    return "".join([*out, text[at:]])


_ENTITIES = ArrayType(StructType([StructField("kind", StringType()), StructField("value", StringType())]))


@F.arrow_udf(StringType())
def _replaced(texts: pa.Array, names: pa.Array) -> pa.Array:
    out = []
    for text, pairs in zip(texts.to_pylist(), names.to_pylist()):
        out.append(replace_entities(text, {(p["kind"], p["value"]): p["surrogate"] for p in pairs or []}))
    return pa.array(out, pa.string())


def choose_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Add ``surrogate`` to distinct entities (``kind``, ``value``).

    No two entities of a kind share one, and none is an entity itself.
    """
    root = fresh_dir(entities.sparkSession, "surrogates")

    @F.arrow_udf(StringType())
    def draw(kinds: pa.Array, values: pa.Array, attempts: pa.Array) -> pa.Array:
        rows = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())
        return pa.array([surrogate(key, (kind, value), attempt) for kind, value, attempt in rows], pa.string())

    attempt = 0
    settled, open_ones = None, entities.withColumn("attempt", F.lit(0))
    while True:
        drawn = write_table(open_ones.withColumn("surrogate", draw("kind", "value", "attempt")), f"{root}/{attempt}")
        drawn = drawn if settled is None else settled.unionByName(drawn)
        # of several entities with one surrogate, the one that had it first keeps it
        owners = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "value")).alias("owner"))
        real = entities.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        judged = drawn.join(owners, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left").select(
            "kind", "value", "attempt", "surrogate",
            (F.col("real").isNull() & (F.col("owner") == F.struct("attempt", "value"))).alias("free"))
        judged = write_table(judged, f"{root}/{attempt}-judged")
        settled = judged.where("free").drop("free")
        taken = judged.where("NOT free")
        if taken.isEmpty():
            return settled.select("kind", "value", "surrogate")
        attempt += 1
        open_ones = taken.select("kind", "value", F.lit(attempt).alias("attempt"))


def with_surrogates(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Replace the entities in every text.

    Returns (``doc``, ``text``, ``n_replaced``) for each input row: the row as it
    was, its new text and the number of distinct entities replaced. Null texts
    stay null. ``key`` makes results repeatable from run to run; without one, a
    new secret is drawn. Emails, telephone, card and social security numbers, IP
    addresses, access keys, long hexadecimal tokens, passwords and titled names
    are replaced, the names also where the same text repeats them without a
    title. Names that never have a title aren't found. Texts without any of
    these are returned as they are.
    """
    secret = (key or secrets.token_hex(32)).encode()
    root = fresh_dir(docs.sparkSession, "personal_data")

    @F.arrow_udf(_ENTITIES)
    def entities_in(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())]))
        return pa.array([[{"kind": k, "value": v} for k, v in sorted({e for _, _, e in find_entities(t)})] for t in texts.to_pylist()], kind)

    rows = docs.select(F.struct("*").alias("doc"), F.col("text").cast("string").alias("text"))
    hinted = F.coalesce(F.col("text").rlike(HINT), F.lit(False))
    # only the few texts that may hold entities are stored and moved
    found = write_table(rows.where(hinted).withColumn("entities", entities_in("text"))
                        .withColumn("row", F.monotonically_increasing_id()), f"{root}/found")
    mentions = found.select("row", F.explode("entities").alias("entity")).select("row", "entity.kind", "entity.value")
    chosen = choose_surrogates(write_table(mentions.select("kind", "value").distinct(), f"{root}/entities"), secret)
    names = mentions.join(chosen, ["kind", "value"]).groupBy("row").agg(
        F.collect_list(F.struct("kind", "value", "surrogate")).alias("names"))
    replaced = found.join(names, "row", "left").select(
        "doc", _replaced("text", "names").alias("text"), F.size("entities").cast("bigint").alias("n_replaced"))
    return rows.where(~hinted).withColumn("n_replaced", F.lit(0).cast("bigint")).unionByName(replaced)


def replace_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """All texts of the ``documents`` table in ``data_dir`` with surrogates: ``doc_id``, ``text``, ``n_replaced``."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    return with_surrogates(docs).select("doc.doc_id", "text", "n_replaced")
