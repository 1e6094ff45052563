"""Replace personal data and secrets by keyed surrogates.

E-mail addresses, telephone, card and bank account numbers, IP addresses, secrets (hexadecimal ones
and access keys with a known prefix) and names after a form of address are replaced by invented
values of the same type, script, gender and layout, with right check digits. So is every other mention of such a name in the same document, with or without the form of address.
A value has the same surrogate wherever it appears, so that references survive, and different
values have different ones: proposals for all distinct values of the corpus are compared with
each other and with the real values, and whichever collides draws again.

Proposals depend on a secret key (HMAC-SHA-256), so the mapping cannot be recomputed without it.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwatch.llm.arrays import batch
from rollwatch.llm.common import read, stored

PATTERNS = {
    "email": re.compile(r"(?<![\w.+-])[\w+-][\w.+-]*@[\w-]+(?:\.[\w-]+)+"),
    "ip": re.compile(r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\d)"),
    # National with a leading 0 (unless it is a date), area code in brackets, international, and North American.
    "phone": re.compile(r"(?<![\w+])(?<!\d[.,:/-])(?=\(?(?:\d[ ./()-]{0,3}){9})(?!\d\d([./-])\d\d\1(?:\d\d){1,2}(?![\d./-]))"
                        r"(?:\(0\d{1,4}\)[ ./-]?|0\d{1,4}(?: ?/ ?|[ .-]))\d{2,8}(?:([ .-])\d{2,8}(?:\2\d{2,8}){0,4})?(?!\d)"
                        r"|(?<![\w+])(?<!\d[.,:/-])0[1-9]\d{8,9}(?!\d)"
                        r"|(?<!\w)(?:\+?\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)"
                        r"|(?<!\w)\+(?=(?:\d[ ./()-]{0,3}){5})\d{1,3}(?:[ .-]?\(0\))?(?:[ ./-]?\d{1,4}){2,6}(?!\d)"
                        r"|(?<![\d.-])(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?!\d)"),
    "card": re.compile(r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\d)"),
    "secret": re.compile(r"(?<!\w)[0-9a-fA-F]{32,}(?!\w)"),
}
IBAN = re.compile(r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")
IPV6 = re.compile(r"(?<![\w:.])(?=[0-9a-fA-F]{0,4}:)(?=[a-fA-F:]{0,38}\d)[0-9a-fA-F:]{4,39}(?![\w:])")
# Access keys of common services: the prefix stays, what follows is secret.
KEY = re.compile(r"(?<!\w)(?:(AKIA|ASIA)[A-Z0-9]{16}|(gh[oprsu]_|github_pat_|glpat-|sk-|sk_live_|xox[abp]-|AIza)[\w-]{16,})(?!\w)")
# Country codes, also after 00, with the 0 that may follow in brackets.
DIALLED = re.compile(r"(?:00)?(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})0?")
# Forms of address with the gender they imply.
ADDRESS = {
    "f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "г-жа", "госпожа"),
    "m": ("Mr", "Herr", "Monsieur", "Señor", "Sr", "г-н", "господин"),
}
GENDER = {title: gender for gender, titles in ADDRESS.items() for title in titles}
ABBREVIATED = ("Mrs", "Ms", "Mme", "Sra", "г-жа", "Mr", "Sr", "г-н")  # may end in a full stop
LETTER = r"[^\W\d_]"
CAPITAL = r"[^\W\d_a-z" + "".join(c for c in map(chr, range(0xDF, 0x530)) if c.islower()) + "]"
# One part of a name: Smith, Jean-Paul, O'Brien, but not the 's of a genitive.
PART = rf"(?:{CAPITAL}['’]{LETTER}{{2,}}|{CAPITAL}{LETTER}+)(?:-{LETTER}+|['’]{CAPITAL}{LETTER}+)*"
# Particles and initials may stand before a part; they are kept.
BEFORE = rf"(?:(?:von|van|de|del|di|da|du|der|den|la)[ \xa0]|[dl]['’]|{CAPITAL}\.[ \xa0]?)*"
TITLES = "|".join(sorted(GENDER, key=len, reverse=True))
NAME = re.compile(rf"(?<!\w)({TITLES})(?:(?:(?<={')|(?<='.join(ABBREVIATED)}))\.)?[ \xa0\n]"
                  rf"({BEFORE}{PART}(?:[ \xa0]{BEFORE}(?!(?:{TITLES})\b){PART})*)")
BARE = re.compile(rf"(?<!\w){PART}(?!\w)")
WORD = re.compile(rf"{LETTER}{{2,}}")
# Syllables and endings of invented names by script: given names by gender, then surnames.
NAMES = {
    "latin": (("ma", "le", "ro", "ni", "sa", "vi", "da", "ju", "te", "li"), {"f": "na", "m": "n"}, {"f": "ner", "m": "ner"}),
    "cyrillic": (("ма", "ле", "ро", "ни", "са", "ви", "да", "ту", "те", "ли"), {"f": "на", "m": "н"}, {"f": "рова", "m": "ров"}),
}
ALPHABETS = ("abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшэюя", "αβγδεζηθικλμνξοπρστυφχψω")


def iban_remainder(account: str) -> int:
    """An account number modulo 97, country and check digits last, letters as 10 to 35: 1 if it is valid."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def coded_mentions(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Bank account numbers, IPv6 addresses and access keys, as ``mentions`` gives them."""
    for m in IBAN.finditer(text):
        account = m[0]
        while account and iban_remainder(account.replace(" ", "")) != 1:
            account = account.rpartition(" ")[0]  # a word in capitals may follow the number
        if len(account) > 12:
            yield m.start(), m.start() + len(account), "iban", account.replace(" ", "")
    for m in IPV6.finditer(text) if text.count(":") > 1 else ():
        try:
            address = ipaddress.IPv6Address(m[0])
        except ValueError:
            continue  # a time of day, say
        if int(address) >> 64:  # not the machine itself
            yield m.start(), m.end(), "ipv6", address.exploded
    yield from ((m.start(), m.end(), "key", m[0]) for m in KEY.finditer(text))


def mentions(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and plain value of everything to replace, left to right."""
    found = []
    if "@" in text:
        found += [(m.start(), m.end(), "email", m[0].lower()) for m in PATTERNS["email"].finditer(text)]
    if re.search(r"\d", text):
        for kind in ("secret", "card", "phone", "ip"):
            found += [(m.start(), m.end(), kind, m[0].lower() if kind in ("secret", "ip") else re.sub(r"\D", "", m[0]))
                      for m in PATTERNS[kind].finditer(text)]
    found += coded_mentions(text)
    names = {}
    for m in NAME.finditer(text):
        gender, last = GENDER[m[1]], m.start(2) + max(m[2].rfind(" "), m[2].rfind("\xa0"))
        for word in WORD.finditer(text, m.start(2), m.end(2)):
            if word[0].islower() and text[word.start() - 1] not in "-'’":
                continue  # a particle
            script = "cyrillic" if re.match("[Ѐ-ӿ]", word[0]) else "latin"
            role = "given" if word.start() < last else "family"
            # A surname is shared by both genders unless its ending shows one.
            shown = gender if role == "given" or script == "cyrillic" else "m"
            found.append((word.start(), word.end(), f"{role}-{shown}-{script}", word[0].lower()))
            names.setdefault(word[0].lower(), found[-1][2])
    if names:
        found += [(word.start(), word.end(), names[word[0].lower()], word[0].lower()) for m in BARE.finditer(text)
                  for word in WORD.finditer(text, m.start(), m.end()) if word[0].lower() in names]
    kept, end = [], 0
    for m in sorted(found, key=lambda m: (m[0], -m[1])):
        if m[0] >= end:
            kept.append(m)
            end = m[1]
    return kept


def draws(key: bytes, *what) -> Iterator[int]:
    """An endless stream of keyed pseudo-random bytes."""
    seed, block = hmac.new(key, repr(what).encode(), hashlib.sha256).digest(), 0
    while True:
        yield from hashlib.sha256(seed + block.to_bytes(8, "big")).digest()
        block += 1


def disguised(text: str, source: Iterator[int], letters: str = "") -> str:
    """Every digit and letter exchanged for another of its kind; other characters stay."""
    made = []
    for c in text:
        alphabet = "0123456789" if c.isdigit() else letters or next((a for a in ALPHABETS if c in a), ALPHABETS[0])
        made.append(alphabet[next(source) % len(alphabet)] if c.isalnum() else c)
    return "".join(made)


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def proposal(key: bytes, kind: str, value: str, attempt: int) -> str:
    """The surrogate that ``value`` draws at its ``attempt``."""
    source = draws(key, kind, value, attempt)
    if kind == "email":
        local, _, domain = value.partition("@")
        host, _, top = domain.rpartition(".")
        # Addresses of one domain stay together.
        return f"{disguised(local, source)}@{disguised(host, draws(key, 'domain', host))}.{top}"
    if kind == "ip":
        public = [n for n in range(1, 224) if n not in (10, 127, 169, 172, 192)]
        return ".".join([str(public[next(source) % len(public)]), *(str(next(source)) for _ in range(3))])
    if kind == "phone":
        code = 1 if value[0] == "0" and value[1] != "0" else DIALLED.match(value).end() if len(value) > 10 else 0
        return value[:code] + str(2 + next(source) % 8) + disguised(value[code + 1:], source)
    if kind == "card":
        body = value[0] + disguised(value[1:-1], source)
        return body + luhn_digit(body)
    if kind == "secret":
        return disguised(value, source, "abcdef")
    if kind == "ipv6":
        return "2" + disguised(value[1:], source, "abcdef")
    if kind in ("iban", "key"):
        kept = 4 if kind == "iban" else KEY.match(value).end(KEY.match(value).lastindex)
        made = value[:kept] + "".join(s.upper() if c.isupper() else s for s, c in zip(disguised(value[kept:].lower(), source), value[kept:]))
        return made if kind == "key" else f"{made[:2]}{98 - iban_remainder(made[:2] + '00' + made[4:]):02d}{made[4:]}"
    role, gender, script = kind.split("-")
    syllables, given, family = NAMES[script]
    # Each failed attempt may lengthen the name, so that there are always enough of them.
    stem = "".join(syllables[next(source) % len(syllables)] for _ in range(2 + attempt // 4))
    return stem + (given if role == "given" else family)[gender]


def rendered(mention: str, kind: str, surrogate: str) -> str:
    """The surrogate in the layout and case of the mention."""
    if kind in ("phone", "card", "iban"):
        signs = iter(surrogate)
        return "".join(next(signs) if c.isalnum() else c for c in mention)
    if kind == "key":
        return surrogate
    if kind == "ipv6":
        short = str(ipaddress.IPv6Address(surrogate))
        return short.upper() if mention.upper() == mention != mention.lower() else short
    if kind in ("email", "secret"):
        return "".join(s.upper() if m.isupper() else s for s, m in zip(surrogate, mention))
    if kind == "ip":
        return surrogate
    return surrogate.upper() if mention.isupper() else surrogate if mention.islower() else surrogate.capitalize()


def found_entities(docs: DataFrame) -> DataFrame:
    """``doc_id, kind, value``: what each document mentions, once."""
    schema = pa.schema([("doc_id", pa.int64()), ("kind", pa.string()), ("value", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            made = [(doc_id, *m) for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text"))
                    for m in sorted({m[2:] for m in mentions(text.as_py())})]
            yield batch(schema, *(zip(*made) if made else ([], [], [])))

    return docs.where("text is not null").select("doc_id", "text").mapInArrow(
        run, "doc_id long, kind string, value string")


def distinct_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """``kind, value, surrogate`` for the distinct ``kind, value`` pairs, without collisions."""
    schema = pa.schema([("kind", pa.string()), ("value", pa.string()), ("attempt", pa.int32()),
                        ("surrogate", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            kinds, values, attempts = (rows.column(n).to_pylist() for n in ("kind", "value", "attempt"))
            yield batch(schema, kinds, values, attempts, [proposal(key, *x) for x in zip(kinds, values, attempts)])

    propose = lambda df: df.mapInArrow(run, "kind string, value string, attempt int, surrogate string")
    real = entities.select("kind", F.col("value").alias("surrogate"), F.lit(-1).alias("attempt"), F.lit("").alias("value"))
    drawn = stored(propose(entities.select("kind", "value", F.lit(0).alias("attempt"))), "surrogates")
    while True:
        # A real value comes before every proposal, and an earlier proposal before a later one.
        claims = drawn.select("kind", "surrogate", "attempt", "value").unionByName(real)
        owners = claims.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "value")).alias("owner"))
        checked = stored(drawn.join(owners, ["kind", "surrogate"])
                         .withColumn("won", F.col("owner.value") == F.col("value")).drop("owner"), "surrogates")
        lost = checked.where("not won")
        if lost.isEmpty():
            return checked.select("kind", "value", "surrogate")
        latest = checked.agg(F.max("attempt")).first()[0] + 1
        again = propose(lost.select("kind", "value", F.lit(latest).cast("int").alias("attempt")))
        drawn = stored(checked.where("won").drop("won").unionByName(again), "surrogates")


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id, text, n_replaced`` for every row of ``docs`` (``doc_id, text``; others ignored).

    Null and empty texts stay as they are. Rows that repeat an id are treated apart, with the
    same surrogates.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stored(found_entities(docs), "entities")
    chosen = distinct_surrogates(found.select("kind", "value").distinct(), key.encode())
    by_doc = (found.join(chosen, ["kind", "value"]).groupBy(F.col("doc_id").alias("owner"))
              .agg(F.collect_set(F.struct("kind", "value", "surrogate")).alias("entities")))
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_replaced", pa.int64())])

    def rewritten(text: str | None, entities: list[dict] | None) -> tuple[str | None, int]:
        if not entities or not text:
            return text, 0
        known = {(e["kind"], e["value"]): e["surrogate"] for e in entities}
        parts, at, places = [], 0, mentions(text)
        for start, end, kind, value in places:
            parts += [text[at:start], rendered(text[start:end], kind, known[kind, value])]
            at = end
        return "".join([*parts, text[at:]]), len(places)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            made = [rewritten(*x) for x in zip(rows.column("text").to_pylist(), rows.column("entities").to_pylist())]
            yield batch(schema, rows.column("doc_id"), *(zip(*made) if made else ([], [])))

    return (docs.join(by_doc, docs["doc_id"].eqNullSafe(by_doc["owner"]), "left").select("doc_id", "text", "entities")
            .mapInArrow(run, "doc_id long, text string, n_replaced long"))


def document_surrogates(spark: SparkSession, path: str, key: str = "replace this key") -> DataFrame:
    """The ``documents`` table with surrogates. Pass a secret ``key`` of your own."""
    return with_surrogates(read(spark, path, "documents"), key)
