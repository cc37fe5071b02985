"""Replaces personal data in texts with keyed surrogates of the same kind and look.

Finds e-mail addresses, phone, card, bank account (IBAN) and social security numbers, IP
addresses, access keys, passwords that are assigned, long hexadecimal secrets, and names after a
form of address with their bare mentions in the same text. Dates, quantities, plain long numbers
and ISBNs are none. An entity's surrogate comes from a keyed hash, so the same entity gets the
same surrogate in every document and spelling, and nobody without the key can find it again.
Letters become letters of the same script and case, digits become
digits, separators stay, card numbers keep a valid check digit if they had one, and names
keep the gender that the form of address tells.

Surrogates of the whole corpus are checked against each other and against the real entities;
those that collide are drawn anew until all differ.

Defined results: null and empty texts stay as they are; texts without entities come back
unchanged; repeated rows are changed alike; other columns are kept.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import re
import secrets
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.session import fresh_path, ship_package

#: Forms of address and the gender they tell, n for none.
_TITLES = {"Mr": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Herr": "m", "Frau": "f", "Monsieur": "m",
           "Madame": "f", "Mme": "f", "Señor": "m", "Señora": "f", "Господин": "m", "Госпожа": "f",
           "Κύριος": "m", "Κυρία": "f", "Mx": "n", "Dr": "n", "Doctor": "n", "Prof": "n", "Professor": "n",
           "Sir": "m", "Mlle": "f", "Sr": "m", "Sra": "f", "Srta": "f", "Dra": "f", "Доктор": "n",
           "Профессор": "n"}
_TITLE = rf"(?:{'|'.join(_TITLES)})\b"
_NAME = r"[^\W\d_a-zа-яёα-ω][^\W\d_]+"
_PREFIX = r"(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)[ .-]?)?|\(\d{2,4}\)[ .-]?)"
_DATE = r"(?:[0-3]?\d\.[01]?\d\.(?:19|20)\d\d|(?:19|20)\d\d\.[01]?\d\.[0-3]?\d)(?!\.?\d)"
#: Phone numbers with dots between groups of digits; dates and decimal fractions are none.
_DOTTED = (rf"{_PREFIX}(?=(?:\.?\d){{7}})\d{{1,4}}(?:\.\d{{2,8}}){{1,5}}"
           rf"|(?!{_DATE})(?=(?:\.?\d){{7}})\d{{2,4}}(?:\.\d{{2,4}}){{2,5}}"
           r"|\d{3}(?:[ -]\d{3}\.|\.\d{3}[ -])\d{4}|0\d{1,4}\.\d{5,8}")
#: Phone numbers without a prefix, by their grouping or first digits, and social security numbers.
_LOCAL = (r"\d{3}(?P<gap>[ -])\d{3}(?P=gap)\d{4}|(?<!\d )0[1-9]\d{0,3}[ /-]\d{3,8}(?:[ -]\d{2,5})*|0\d{8,10}|1[3-9]\d{9}|\d{3}-\d{4}"
          r"|\d{3}-\d{2}-\d{4}")
_CARD = r"\d{4}(?P<by>[ -]?)\d{4}(?P=by)\d{4}(?P=by)\d{4}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5}"
_KEY = (r"(?:[sprk]k[-_](?:[a-z]+[-_])*|gh[a-z]_|xox[a-z]-|AKIA|ASIA|AIza)(?=[\w-]*\d)[\w-]{14,}")
_HEX = re.compile(r"(?=[a-fA-F]*\d)(?:[0-9a-f]{32,}|[0-9A-F]{32,})")
#: Given names that are common words too: alone at the start of a sentence they stay.
_WORDS_TOO = {"will", "mark", "may", "june", "april", "grace", "hope", "faith", "joy", "rose", "bill", "art",
              "frank", "grant", "chance", "august", "miles", "rich", "sandy", "summer", "dawn", "iris", "pat"}
_ENTITY = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]+@\w[\w-]*(?:\.[\w-]*\w)+)"
    r"|(?P<hex>(?<![0-9A-Za-z])(?=[a-fA-F]*\d)(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Za-z]))"
    r"|(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d))"
    r"|(?i:password|passwd|pwd|secret|token|api[ _-]?key)[\"']?\s?[=:]\s?[\"']?"
    r"(?P<secret>(?=[^\s\"',;]*\d)[^\s\"',;]{5,}[^\s\"',;.!?)])"
    rf"|(?P<key>(?<![\w-]){_KEY})"
    r"|(?P<iban>(?<!\w)[A-Z]{2}\d\d(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?(?!\w))"
    r"|(?P<ip6>(?<![\w:.])(?=[0-9A-Fa-f:]*\d)(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:]))"
    rf"|(?P<number>(?<![\w.-])(?:{_CARD}|{_DOTTED}|{_PREFIX}\d(?:[ -]?\d){{5,14}}|{_LOCAL})(?![\w-]|\.\d))"
    rf"|(?P<title>\b(?:{_TITLE}\.?[ ])+)(?!{_TITLE})(?P<name>{_NAME}(?:[ -]{_NAME})?)")
_KINDS = ("email", "hex", "ip", "secret", "key", "iban", "ip6", "number", "name")
#: What stands before the first word of a sentence.
_OPENING = re.compile(r"(?:\A|[.!?:\n][\"')]?\s*|\n)\Z")
_WORD = re.compile(r"[^\W\d_]+")
_SCRIPTS = {"latin": ("bdfgklmnprstvz", "aeiou", "abcdefghijklmnopqrstuvwxyz"),
            "cyrillic": ("бвгдзклмнпрст", "аеиоу", "абвгдежзиклмнопрстуфхцчшэюя"),
            "greek": ("βγδκλμνπρστ", "αεηιο", "αβγδεζηθικλμνξοπρστυφχψω")}


def script_of(text: str) -> str:
    last = max((c for c in text.lower() if c.isalpha()), default="a")
    return "cyrillic" if "Ѐ" <= last <= "ӿ" else "greek" if "Ͱ" <= last <= "Ͽ" else "latin"


def luhn(digits: str) -> bool:
    """Whether a number passes the check-digit rule of payment cards."""
    double = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 if d > 9 else d for d in double)) % 10 == 0


def iban_rest(form: str) -> int:
    """An account number's remainder by the rule for its check digits; valid ones leave 1."""
    return int("".join(str(int(c, 36)) for c in form[4:] + form[:4])) % 97


def find(text: str | None) -> list[tuple[int, int, str, str]]:
    """Entities as (start, end, kind, canonical form); spellings of one entity share the form.

    A given name and a family name are entities of their own, so that "Mr. Bo Lind" and
    "Mr. Lind" keep pointing at the same person. So does "Lind" alone, before or after them;
    in lower case it may be a common word and stays.
    """
    found, names = [], []
    for m in _ENTITY.finditer(text or ""):
        kind = next(k for k in _KINDS if m[k] is not None)
        if kind in ("secret", "key"):
            value = m[kind]
            found.append((*m.span(kind), "hex", value.lower()) if _HEX.fullmatch(value) else (*m.span(kind), "secret", value))
        elif kind == "iban":
            if iban_rest(form := m[0].replace(" ", "")) == 1:
                found.append((*m.span(), kind, form))
        elif kind == "ip6":
            try:
                found.append((*m.span(), kind, str(ipaddress.IPv6Address(m[0]))))
            except ValueError:  # a time, or hexadecimal text with colons
                pass
        elif kind != "name":
            form = re.sub(r"\D", "", m[0]) if kind == "number" else m[0].lower()
            if country := re.match(r"\+\d+(?=\D)", m[0]):
                kind, form = "phone", f"{country[0]} {form[len(country[0]) - 1:]}"
            found.append((*m.span(), kind, form))
        if kind != "name":
            continue
        gender = next((g for t in _WORD.findall(m["title"]) if (g := _TITLES[t]) != "n"), "n")
        parts = list(re.finditer(_NAME, m["name"]))
        for i, part in enumerate(parts):
            kind = f"given-{gender}" if i < len(parts) - 1 else "family"
            at = m.start("name")
            # a lone name may be a given name, and a title without gender may be of someone known
            unsure = len(parts) == 1 or kind == "given-n"
            names.append((unsure, at + part.start(), at + part.end(), kind, part[0].lower()))
    if not names:
        return found
    known: dict[str, str] = {}
    for *_, kind, form in sorted(names, key=lambda n: (n[0], n[3] == "family")):
        known.setdefault(form, kind)
    found += [(start, end, known[form] if unsure else kind, form) for unsure, start, end, kind, form in names]
    found.sort()
    bare, at = [], 0
    for start, end in [e[:2] for e in found] + [(len(text), len(text))]:
        bare += [(*m.span(), known[m[0].lower()], m[0].lower()) for m in _WORD.finditer(text, at, start)
                 if m[0].lower() in known and not m[0][0].islower()
                 and not (m[0].lower() in _WORDS_TOO and _OPENING.search(text, max(m.start() - 4, 0), m.start()))]
        at = end
    return sorted(found + bare)


def surrogate(key: bytes, kind: str, form: str, attempt: int = 0) -> str:
    """The canonical form of an entity's replacement."""
    seed = hmac.new(key, f"{kind}\0{form}\0{attempt}".encode(), hashlib.sha256).digest()
    draw = int.from_bytes(hashlib.shake_256(seed).digest(len(form) + 16), "big")

    def pick(choices):
        nonlocal draw
        draw, at = divmod(draw, len(choices))
        return choices[at]

    if kind == "ip":
        return ".".join(str(1 + pick(range(254))) for _ in range(4))
    if kind == "family" or kind.startswith("given"):
        hard, soft, _ = _SCRIPTS[script_of(form)]
        # more syllables with every few attempts, so names never run out
        stem = "".join(pick(hard) + pick(soft) for _ in range(max(2, len(form) // 3) + attempt // 4))
        return stem + (pick(hard) + soft[0] if kind == "given-f" else pick(hard))
    if kind == "hex":
        return "".join(pick("0123456789abcdef") for _ in form)
    head, _, host = form.partition("@")

    def like(text: str) -> str:
        return "".join(pick("0123456789") if c.isdigit() else
                       pick(_SCRIPTS[script_of(c)][2]) if c.isalpha() else c for c in text)

    if kind == "ip6":  # addresses land in the range reserved for documentation
        return str(ipaddress.IPv6Address("2001:db8:" + ":".join(f"{pick(range(1 << 16)):x}" for _ in range(6))))
    if kind == "secret":
        kept = re.match(r"(?:[a-z]{2,4}[-_])+|AKIA|ASIA|AIza|", form).end()
        letters = "abcdefghijklmnopqrstuvwxyz"
        return form[:kept] + "".join(pick("0123456789") if c.isdigit() else pick(letters.upper()) if c.isupper() else
                                     pick(letters) if c.isalpha() else c for c in form[kept:])
    if kind == "iban":
        body = "".join(pick("0123456789") if c.isdigit() else pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ") for c in form[4:])
        return f"{form[:2]}{98 - iban_rest(form[:2] + '00' + body):02d}{body}"
    if kind == "email":
        # addresses land in the domain reserved for examples, below their own top-level domain's name
        labels = host.split(".")
        return f"{like(head)}{'x' * (attempt // 8)}@{like('.'.join(labels[:-2]) or 'mail')}.example.{labels[-1]}"
    if kind == "phone":
        country, _, rest = form.partition(" ")
        return f"{country} {like(rest)}"
    # first digits that tell trunk calls, mobiles and some cards stay
    new = form[:2] + like(form[2:]) if kind == "number" and form[0] in "013" else like(form)
    if kind == "number" and 13 <= len(form) <= 19 and luhn(form):
        new = next(new[:-1] + d for d in "0123456789" if luhn(new[:-1] + d))
    return new


def render(kind: str, mention: str, new: str) -> str:
    """A surrogate in the spelling of the mention it replaces."""
    if kind in ("number", "phone"):
        digits = filter(str.isdigit, new)
        return "".join(next(digits) if c.isdigit() else c for c in mention)
    if kind == "iban":
        places = iter(new)
        return "".join(c if c == " " else next(places) for c in mention)
    if kind in ("secret", "ip6"):
        return new
    if mention.isupper():
        return new.upper()
    return new.capitalize() if mention[:1].isupper() and kind != "email" else new


def _may_hold(text: Column) -> Column:
    """What every entity has, by the cheapest test: a digit, an @ or a form of address."""
    return reduce(or_, (F.contains(text, F.lit(title)) for title in _TITLES), text.rlike("[0-9@]"))


def session_key(spark) -> str:
    """The key in ``spark.canopy.surrogateKey``; without one, a new secret key that nobody keeps."""
    return spark.conf.get("spark.canopy.surrogateKey", None) or secrets.token_hex(16)


def replace_entities(docs: DataFrame, key: str, *, text: str = "text",
                     count: str | None = None) -> DataFrame:
    """``docs`` with surrogates in ``text``; ``count`` names a column for the entities replaced."""
    spark, secret = docs.sparkSession, key.encode()
    ship_package(spark)
    mention = "array<struct<kind:string,form:string>>"
    found_type = pa.list_(pa.struct([("kind", pa.string()), ("form", pa.string())]))

    @F.arrow_udf(mention)
    def entities(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": k, "form": f} for k, f in dict.fromkeys(e[2:] for e in find(t))]
                         for t in texts.to_pylist()], found_type)

    @F.arrow_udf("string")
    def draw(kinds: pa.Array, forms: pa.Array, attempts: pa.Array) -> pa.Array:
        return pa.array([surrogate(secret, *x) for x in zip(
            kinds.to_pylist(), forms.to_pylist(), attempts.to_pylist())], pa.string())

    @F.arrow_udf("struct<text:string,n:int>")
    def rewrite(texts: pa.Array, tables: pa.Array) -> pa.Array:
        out = []
        for t, table in zip(texts.to_pylist(), tables.to_pylist()):
            new = {(r["kind"], r["form"]): r["new"] for r in table or []}
            parts, at, n = [], 0, 0
            for start, end, kind, form in find(t):
                parts += [t[at:start], render(kind, t[start:end], new[kind, form])]
                at, n = end, n + 1
            out.append({"text": "".join(parts) + t[at:], "n": n})
        return pa.array(out, pa.struct([("text", pa.string()), ("n", pa.int32())]))

    # what a text needs depends on the text alone: its hash stands for it, whatever its key is
    at = fresh_path(spark, "entities")
    may_hold = F.coalesce(_may_hold(F.col(text)), F.lit(False))
    (docs.where(may_hold).select(F.sha2(text, 256).alias("of"), entities(text).alias("e"))
     .select("of", F.explode("e").alias("e")).select("of", "e.*").distinct().write.parquet(at))
    mentions = spark.read.parquet(at)
    table = distinct_surrogates(mentions.select("kind", "form").distinct(), draw)
    needed = (mentions.join(table, ["kind", "form"]).groupBy("of")
              .agg(F.collect_list(F.struct("kind", "form", "new")).alias("table")))
    changed = (docs.where(may_hold).select(F.struct("*").alias("row"), F.sha2(text, 256).alias("of"))
               .join(needed, "of", "left").select("row", rewrite(F.col("row")[text], "table").alias("new")))
    kept = [c for c in docs.columns if c != count]
    columns = [F.col("new.text").alias(text) if c == text else F.col("row")[c].alias(c) for c in kept]
    if count is None:
        return changed.select(*columns).unionAll(docs.where(~may_hold))
    return changed.select(*columns, F.col("new.n").alias(count)).unionAll(
        docs.where(~may_hold).select(*kept, F.lit(0).alias(count)))


def distinct_surrogates(entities: DataFrame, draw) -> DataFrame:
    """Columns kind, form, new: surrogates that differ from each other and from every entity."""
    spark = entities.sparkSession
    settled, open_rows, attempt = None, entities, 0
    while True:
        at = fresh_path(spark, "surrogates")
        drawn = open_rows.withColumn("new", draw("kind", "form", F.lit(attempt)))
        taken = entities.select("kind", F.col("form").alias("new"), F.lit("").alias("form"))
        if settled is not None:
            taken = taken.unionAll(settled.select("kind", "new", F.lit("").alias("form")))
        # of equal draws the smallest entity keeps its own, unless the value is taken
        first = (drawn.select("kind", "new", "form").unionAll(taken).groupBy("kind", "new")
                 .agg(F.min("form").alias("first")))
        (drawn.join(first, ["kind", "new"]).withColumn("kept", F.col("form") == F.col("first"))
         .select("kind", "form", "new", "kept").write.parquet(at))
        rows = spark.read.parquet(at)
        kept = rows.where("kept").drop("kept")
        settled = kept if settled is None else settled.unionAll(kept)
        open_rows, attempt = rows.where("not kept").select("kind", "form"), attempt + 1
        if open_rows.isEmpty():
            return settled
