"""Personal data replaced by consistent surrogates.

Every entity (an address, a number, a person's name) gets one surrogate for all
its mentions, derived from a secret key.  A surrogate has the type and format
of the original: digits stay digits, names keep gender, script and case.  All
surrogates are checked against each other and against the entities themselves;
where two meet, one is derived anew until all differ.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.texts import documents, saved

EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+")
CARD = re.compile(r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])")
ADDRESS = re.compile(r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)")
SOCIAL = re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])")
PHONE = re.compile(r"(?<![\w.+-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}(?![\w-])")
BARE_PHONE = re.compile(r"(?<![\w.,+-])[2-9]\d{9}(?![\w-]|[.,]\d)")
BARE_SOCIAL = re.compile(r"(?:(?<=ssn )|(?<=SSN )|(?<=ssn: )|(?<=SSN: ))\d{9}(?!\w)")
ACCOUNT = re.compile(r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")
SECRET = re.compile(r"(?<!\w)(?:AKIA[A-Z0-9]{16}|[0-9a-f]{32,64})(?!\w)")
DIGIT = re.compile(r"\d")
TITLE = re.compile(r"(?<!\w)(Mr|Mrs|Ms|Miss|Herrn?|Frau|Monsieur|Mme|Madame|Señor|Señora|Sr|Sra|Г-н|Г-жа)\.? (?:(?:Dr|Prof)\.? )*(?=[^\W\d_])")
WORD = re.compile(r"[^\W\d_]+")
JOINT = re.compile(r"[-'’]| +")  # between the words of a name
AFTER_INITIAL = re.compile(r"\. *(?=[^\W\d_])|[-'’]| +")
PARTICLES = {"von", "van", "vom", "zu", "zur", "der", "den", "dem", "de", "del", "della", "di", "da", "do", "dos", "du", "la", "le",
             "ten", "ter", "bin", "ibn", "al", "el", "y"}

# Earlier kinds win where mentions overlap. The character is one that every mention of the kind has.
# All kinds but emails and secrets have a digit, of any script.
PATTERNS = [("email", EMAIL, "@"), ("secret", SECRET, None), ("account", ACCOUNT, None), ("card", CARD, None),
            ("address", ADDRESS, "."), ("social", SOCIAL, "-"), ("phone", PHONE, None), ("phone", BARE_PHONE, None), ("social", BARE_SOCIAL, None)]
MALE = {"Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Г-н"}

# Invented given names end and surnames are built from syllables of the script, so that they never run out.
SYLLABLES = {"latin": ["ba", "de", "fi", "go", "ka", "le", "mi", "no", "pa", "re", "si", "to", "va", "we", "zi", "ru"],
             "cyrillic": ["ба", "де", "фи", "го", "ка", "ле", "ми", "но", "па", "ре", "си", "то", "ва", "же", "зи", "ру"],
             "han": list("山川田中林森石木村上原野小大高松"),
             "greek": ["βα", "δε", "φι", "γο", "κα", "λε", "μι", "νο", "πα", "ρε", "σι", "το", "χα", "ψε", "ζι", "ρυ"]}
ENDINGS = {"latin": {"m": ["n", "rd", "s"], "f": ["na", "lia", "ra"]},
           "han": {"m": ["男", "太", "郎"], "f": ["子", "美", "花"]},
           "cyrillic": {"m": ["н", "р", "слав"], "f": ["на", "лия", "ра"]},
           "greek": {"m": ["ς", "νος", "ρας"], "f": ["να", "λια", "ρα"]}}

MENTIONS = "kind string, entity string, start int, stop int"


def script_of(word: str) -> str:
    ranges = {"cyrillic": "[Ѐ-ӿ]", "greek": "[Ͱ-Ͽ]", "han": "[぀-ヿ㐀-鿿]"}
    return next((script for script, letters in ranges.items() if re.search(letters, word)), "latin")


def titled_names(text: str) -> Iterator[tuple[str, str, int, int]]:
    """(kind, entity, start, stop) of initials and capitalised words after a title; the last name is the surname.

    Words of scripts without capitals count as capitalised.
    """
    for title in TITLE.finditer(text):
        names: list[list[re.Match]] = [[]]
        word = WORD.match(text, title.end())
        while word and (not word[0][0].islower() or word[0] in PARTICLES):
            if not word[0][0].islower():
                names[-1].append(word)
            joint = (AFTER_INITIAL if len(word[0]) == 1 else JOINT).match(text, word.end())
            if joint and joint[0] not in "-'’" and names[-1]:
                names.append([])
            word = joint and WORD.match(text, joint.end())
        names = [name for name in names if name]
        for k, name in enumerate(names):
            kind = "surname" if k == len(names) - 1 else "given-m" if title[1] in MALE else "given-f"
            yield from ((kind, part[0].lower(), part.start(), part.end()) for part in name)


def find_mentions(text: str) -> list[tuple[str, str, int, int]]:
    """(kind, entity, start, stop) without overlaps, in order.

    Mentions of an entity may differ in case, spaces and punctuation.  People
    are found by their titles; each word of a name is an entity of its own, so
    a surname alone gets the surrogate that it has in the full name.  Names
    found so are replaced wherever the text has them capitalised.
    """
    found: list[tuple[str, str, int, int]] = []
    has_digit = any(map(text.__contains__, "0123456789")) or not text.isascii() and DIGIT.search(text) is not None
    taken = bytearray(len(text))

    def take(kind: str, entity: str, start: int, stop: int) -> None:
        if not any(taken[start:stop]):
            taken[start:stop] = b"\1" * (stop - start)
            found.append((kind, entity, start, stop))

    for kind, pattern, mark in PATTERNS:
        if kind not in ("email", "secret") and not has_digit or mark and mark not in text:
            continue
        for m in pattern.finditer(text):
            plain = m[0].lower() if kind == "email" else m[0] if kind == "address" else re.sub(r"[\W_]", "", m[0])
            plain = plain if plain.isascii() else DIGIT.sub(lambda digit: str(int(digit[0])), plain)
            take(kind, plain[-10:] if kind == "phone" else plain, m.start(), m.end())
    known: dict[str, str] = {}
    names = list(titled_names(text))
    given = {entity[0]: (kind, entity) for kind, entity, _, _ in reversed(names) if len(entity) > 1 and kind != "surname"}
    for kind, entity, start, stop in names:
        # An initial stands for the first given name that starts with it, and so gets that one's initial.
        take(*(given.get(entity, (kind, entity)) if len(entity) == 1 else (kind, entity)), start, stop)
        if len(entity) > 1 and known.get(entity) != "surname":
            known[entity] = kind
    if known:
        for m in WORD.finditer(text):
            if not m[0][0].islower() and (kind := known.get(m[0].lower())):
                take(kind, m[0].lower(), m.start(), m.end())
    return sorted(found, key=lambda mention: mention[2])


def surrogate(kind: str, entity: str, key: bytes, attempt: int = 0) -> str:
    """A replacement in plain form; later attempts differ, and get longer where the form allows it."""
    seed = f"{kind}|{entity}|{attempt}".encode()
    noise = b"".join(hashlib.blake2b(seed + bytes([k]), key=key).digest() for k in range(len(entity) // 64 + 1))
    if kind == "address":
        return ".".join(str(b % 254 + 1) for b in noise[:4])
    if kind.startswith("given") or kind == "surname":
        script = script_of(entity)
        syllables = [SYLLABLES[script][b % 16] for b in noise[:(2 if kind != "surname" else 3) + attempt // 2]]
        ending = ENDINGS[script][kind[-1]][noise[9] % 3] if kind != "surname" else ""
        return "".join(syllables) + ending
    local, at, domain = entity.partition("@")
    hexadecimal = kind == "secret" and not entity.startswith("AKIA")
    out = []
    for k, (char, b) in enumerate(zip(local, noise)):
        fixed = kind == "secret" and entity.startswith("AKIA") and k < 4 or kind == "account" and k < 2
        if fixed or not char.isalnum():
            out.append(char)
        elif hexadecimal:
            out.append("0123456789abcdef"[b % 16])
        elif char.isdigit():
            out.append(str(b % 9 + 1 if k == 0 else b % 10))
        else:
            out.append(chr((65 if char.isupper() else 97) + b % 26))
    if at:
        out += [chr(97 + b % 26) for b in noise[-attempt:]] if attempt else []
        return "".join(out) + "@" + ("example." + domain.rpartition(".")[2])
    if kind == "card" and luhn(entity) == 0:
        out[-1] = "0"
        out[-1] = str(-luhn("".join(out)) % 10)
    return "".join(out)


def luhn(digits: str) -> int:
    """The check sum of a card number: 0 for a valid one."""
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10


def in_format(kind: str, mention: str, plain: str) -> str:
    """The plain surrogate with the case, spaces, punctuation and kind of digits of the mention."""
    digit = None if mention.isascii() else DIGIT.search(mention)
    if digit and not digit[0].isascii():
        zero = ord(digit[0]) - int(digit[0])
        return re.sub("[0-9]", lambda d: chr(zero + int(d[0])), in_format(kind, DIGIT.sub("0", mention), plain))
    if kind in ("email", "address"):
        return plain.upper() if mention.isupper() and kind == "email" else plain
    if kind.startswith("given") or kind == "surname":
        if len(mention) == 1:  # an initial stays one
            return plain[0].upper()
        return plain.upper() if mention.isupper() else plain[0].upper() + plain[1:]
    spare = sum(c.isalnum() for c in mention) - len(plain)
    chars = iter(plain)
    out = []
    for char in mention:
        if char.isalnum() and spare > 0:  # a phone number's country code stays
            out.append(char)
            spare -= 1
        else:
            out.append(next(chars) if char.isalnum() else char)
    return "".join(out)


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """(kind, entity, surrogate) for distinct (kind, entity): all surrogates of a kind differ, from entities too."""
    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("kind", "entity", "attempt")))
            made = pa.array([surrogate(kind, entity, key, attempt) for kind, entity, attempt in rows], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, made], [*batch.schema.names, "surrogate"])

    real = entities.select("kind", F.col("entity").alias("surrogate"))
    open_rows, done, attempt = entities.select("kind", "entity"), None, 0
    while True:
        drawn = open_rows.withColumn("attempt", F.lit(attempt)).mapInArrow(
            derive, "kind string, entity string, attempt int, surrogate string")
        drawn = saved(drawn.select("kind", "entity", "surrogate"))
        free = drawn.join(real, ["kind", "surrogate"], "left_anti")
        if done is not None:
            free = free.join(done, ["kind", "surrogate"], "left_anti")
        won = free.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity")).select("kind", "entity", "surrogate")
        done = saved(won if done is None else done.unionByName(won))
        open_rows = saved(drawn.join(done, ["kind", "entity"], "left_anti").select("kind", "entity"))
        if open_rows.isEmpty():
            return done
        attempt += 1


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """(doc_id, text, n_replaced) of every document, mentions replaced; a null text stays null.

    Only documents with mentions are shuffled.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "entity", "start", "stop"), m)) for m in find_mentions(t or "")]
                     for t in batch["text"].to_pylist()]
            kind = pa.list_(pa.struct({"kind": pa.string(), "entity": pa.string(), "start": pa.int32(), "stop": pa.int32()}))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text"], pa.array(found, kind)], ["doc_id", "text", "found"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, changes in zip(batch["text"].to_pylist(), batch["changes"].to_pylist()):
                parts, at = [], 0
                for change in sorted(changes, key=lambda c: c["start"]):
                    start, stop = change["start"], change["stop"]
                    parts += [text[at:start], in_format(change["kind"], text[start:stop], change["surrogate"])]
                    at = stop
                texts.append("".join(parts) + text[at:])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string()), batch["n_replaced"]],
                                             ["doc_id", "text", "n_replaced"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id long, text string, found array<struct<{MENTIONS}>>")
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    touched = saved(rows.filter(F.size("found") > 0))
    mentions = touched.select("row", F.inline("found"))
    names = assign_surrogates(saved(mentions.select("kind", "entity").distinct()), key)
    changes = mentions.join(names, ["kind", "entity"]).groupBy("row").agg(
        F.collect_list(F.struct("kind", "start", "stop", "surrogate")).alias("changes"))
    changed = touched.join(changes, "row").select("doc_id", "text", F.size("changes").alias("n_replaced"), "changes")
    clean = rows.filter(F.size("found") == 0).select("doc_id", "text", F.lit(0).alias("n_replaced"))
    return clean.unionByName(changed.mapInArrow(write, "doc_id long, text string, n_replaced int"))


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's documents with surrogates; the key is `wattline.surrogates.key` of the session.

    Without that setting each run draws a key of its own, so that nobody can
    derive its surrogates again; two runs then give different ones.
    """
    key = spark.conf.get("wattline.surrogates.key", None)
    return replace_personal_data(documents(spark, folder), hashlib.sha512(key.encode()).digest() if key else secrets.token_bytes(64))
