"""Personal data replaced by keyed surrogates of the same kind and format.

E-mail and network addresses, phone, card, account and identity numbers, secrets and
names are found in the whole text and replaced; all other text stays as it is. The same
entity gets the same surrogate in every document, also when it is written in another
format or case, and two entities never share one:

* numbers go through a keyed permutation of all numbers of their length, which
  is one-to-one, and keep their punctuation, country code and check digit rule;
* addresses, secrets and names are drawn from a keyed hash. All addresses and names of
  the collection are checked for clashes; only those that clash get longer ones, so
  documents that join a collection leave the surrogates of the others as they are.

People are known by a title (``Mrs. Anna Lopez``). Every word of such a name is then
replaced wherever it stands in the text, with or without a title, so short forms agree
with the full name. Titles stay, and surrogates keep the script and, for common first
names and names in -a, the gender.

Odd input: null texts stay null, texts without entities stay unchanged, repeated rows
are replaced alike, an empty table stays empty. Columns other than the text are
untouched, whatever their names.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMAIL = r"(?<![\w.+-])[\wÀ-ɏ.+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
IP = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
PHONE = (
    r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)"
    r"|(?<![\w.])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<![\w.-])(?:\d{3}[.-])?\d{3}-\d{4}(?![\d-])"
    # Ten digits in groups or in one; one group is no number of seconds, amount, path or round figure.
    r"|(?<![\w.,-])[2-9]\d{2}[. ]\d{3}[. ]\d{4}(?!\w|[.,-]\d)|(?<![\w.,$€£/=#-])[2-9]\d{9}(?<!0{6})(?!\w|[.,-]\d)"
    # National numbers with a leading zero: an area code of three digits or more, or pairs of digits.
    r"|(?<![\w.,-])0[1-9]\d{1,3}[ /-]\d{3,4}[ -]?\d{3,5}(?!\w|[.,-]\d)|(?<![\w.,-])0[1-9](?:[ .-]\d{2}){4}(?!\w|[ .,-]\d)"
)
ID_NUMBER = r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\d-])"
CARD = r"(?<![\w.])\d(?:[ -]?\d){12,18}(?!\d)"
IBAN = r"(?<![\w-])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
GROUP = "[0-9A-Fa-f]{1,4}"
SOME_GROUPS = f"(?:{GROUP}(?::{GROUP}){{0,5}})?"
IPV6 = rf"(?<![\w:.])(?=[\w:]*\d)(?:(?:{GROUP}:){{7}}{GROUP}|{SOME_GROUPS}::{SOME_GROUPS})(?![\w:])"
SECRET = r"(?<!\w)(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?!\w)"
#: How the access keys of common services begin; other keys are long words of capitals, small letters and digits.
KEY_START = r"(?:sk|pk|rk)[-_]|gh[pousr]_|github_pat_|glpat-|xox[abeprs]-|AKIA|ASIA|AIza"
ACCESS_KEY = (
    r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*\d)"
    rf"(?:(?:{KEY_START})[\w-]{{16,}}|(?=[A-Z0-9_]*[a-z])(?=[a-z0-9_]*[A-Z])\w{{24,}})(?![\w-])"
)
KINDS = {
    "email": EMAIL, "ip": IP, "id_number": ID_NUMBER, "phone": PHONE, "card": CARD, "iban": IBAN, "ipv6": IPV6, "secret": SECRET, "access_key": ACCESS_KEY,
}
#: Positions within a word are passed over at once; number patterns are tried only where a number can start.
ENTITY = f"(?<!\\w)(?:{EMAIL}|(?=[0-9+(])(?:{'|'.join([IP, ID_NUMBER, PHONE, CARD])})|{IBAN}|(?=[0-9A-Fa-f:]){IPV6}|{SECRET}|{ACCESS_KEY})"
#: Codes of one or two digits; all others have three.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

TITLES = (
    "Mr", "Mrs", "Ms", "Mx", "Miss", "Sir", "Dr", "Doctor", "Prof", "Professor", "Herr", "Frau", "Doktor", "Monsieur", "Madame", "Mme",
    "Señor", "Señora", "Sr", "Sra", "Signor", "Signora", "Господин", "Госпожа",
)
TITLE = rf"(?:(?:{'|'.join(TITLES)})\.? )+"
NAME_WORD = r"\p{Lu}[\p{L}'’]*\p{L}"
PARTICLE = r"(?:\p{Lu}\. ?|(?:van|von|der|den|de|del|della|di|da|dos|du|la|le|ten|ter|zu) )*"
ONE_NAME = rf"{PARTICLE}{NAME_WORD}(?:-{NAME_WORD})*"
NAME = rf"(?<![\p{{L}}\p{{N}}_]){TITLE}{ONE_NAME}(?: {ONE_NAME}){{0,3}}"

CONSONANTS, VOWELS, ENDS = "bdfgklmnprstvz", "aeiou", " lnrs"
#: The letters of surrogates in other scripts.
SCRIPTS = {"Cyrillic": "бдфгклмнпрствзаеиоу", "Greek": "βδφγκλμνπρστξζαειου"}
#: Common first names whose ending does not tell their gender.
FEMALE = (
    "alice anne beatriz brigitte carmen carol catherine chantal charlotte claire deborah dolores dorothy elizabeth emily esther gertrud "
    "heather helen hélène ingrid isabel jane janet jennifer joan judith karen kathleen katrin kristin laure margaret marion mary megan "
    "mercedes nancy nicole pilar rachel rosemary ruth sarah sharon sophie susan sylvie ursel valérie yvonne zoe"
).split()
MALE = (
    "adam alexander andreas andrew antonio bernd brian carlos charles christian daniel david diego edward felipe françois frank franz george hans "
    "harry heinrich henry jack jacques james jan jean jens joachim john jorge joseph josé juan jürgen karl kevin klaus luis mark martin matthew "
    "michael miguel olivier otto patrick paul pedro peter philippe pierre ralf richard robert stefan steven thomas tim walter william wolfgang"
).split()


def kind(entity: Column) -> Column:
    """The kind of a matched entity, the first of ``KINDS`` that fits the whole of it."""
    chosen = F.lit(None).cast("string")
    for name, pattern in reversed(KINDS.items()):
        chosen = F.when(entity.rlike(f"^(?:{pattern})$"), F.lit(name)).otherwise(chosen)
    return chosen


def canonical(entity: Column, of_kind: Column) -> Column:
    """What is the same for all ways to write an entity."""
    digits = F.regexp_replace(F.regexp_replace(entity, COUNTRY, ""), r"\D", "")
    return (
        F.when(of_kind.isin("phone", "card", "id_number"), digits)
        .when(of_kind == "iban", F.replace(entity, F.lit(" "), F.lit("")))
        .when(of_kind == "ipv6", _groups(entity))
        .when(of_kind == "access_key", entity)
        .otherwise(F.lower(entity))
    )


def _groups(address: Column) -> Column:
    """All eight groups of a network address of the long kind, with four digits each."""
    side = lambda n: F.filter(F.split(F.substring_index(F.lower(address), "::", n), ":"), lambda g: g != "")
    left, right = side(1), F.when(F.contains(address, F.lit("::")), side(-1)).otherwise(F.array().cast("array<string>"))
    missing = F.greatest(F.lit(0), 8 - F.size(left) - F.size(right))
    return F.array_join(F.transform(F.concat(left, F.array_repeat(F.lit("0"), missing), right), lambda g: F.lpad(g, 4, "0")), ":")


def _hash(key: str, *parts: Column) -> Column:
    return F.xxhash64(F.lit(key), *parts)


def _permuted(number: Column, key: str) -> Column:
    """A keyed one-to-one map of the digit strings of one length: rounds that add a hash of one half to the other."""
    n = F.length(number)
    half = F.floor(n / 2).cast("int")
    size = lambda digits: F.rpad(F.lit("1"), digits + 1, F.lit("0")).cast("long")
    start = F.struct(F.substring(number, F.lit(1), half).cast("long").alias("a"), F.substring(number, half + 1, n).cast("long").alias("b"))
    add = lambda to, by, i, m: F.pmod(to + F.pmod(_hash(key, by, i, n), m), m)
    step = lambda x, i: F.struct(
        F.when(i % 2 == 0, add(x["a"], x["b"], i, size(half))).otherwise(x["a"]).alias("a"),
        F.when(i % 2 == 1, add(x["b"], x["a"], i, size(n - half))).otherwise(x["b"]).alias("b"),
    )
    text = lambda x: F.concat(F.lpad(x["a"].cast("string"), half, F.lit("0")), F.lpad(x["b"].cast("string"), n - half, F.lit("0")))
    return F.aggregate(F.sequence(F.lit(0), F.lit(5)), start, step, text)


def _check_sum(digits: Column) -> Column:
    """The sum whose last digit completes a card number: every other digit from the right counts twice."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, doubled(c.cast("int"))).otherwise(c.cast("int")))
    return F.aggregate(each, F.lit(0), lambda total, x: total + x)


def _card(number: Column, key: str) -> Column:
    """Permute all but the last digit, and keep how far the last is from the right check digit."""
    front, last = F.substring(number, F.lit(1), F.length(number) - 1), F.substring(number, -1, 1).cast("int")
    new = _permuted(front, key)
    return F.concat(new, F.pmod(last + _check_sum(front) - _check_sum(new), F.lit(10)).cast("string"))


def _address(ip: Column, key: str) -> Column:
    """A keyed permutation of the four-byte addresses, by the same rounds on two bytes each."""
    part = lambda i: F.get(F.split(ip, r"\."), F.lit(i)).cast("long")
    pair = lambda i: F.pmod(part(i), F.lit(256)) * 256 + F.pmod(part(i + 1), F.lit(256))
    add = lambda to, by, i: F.pmod(to + F.pmod(_hash(key, by, i), F.lit(65536)), F.lit(65536))
    step = lambda x, i: F.struct(
        F.when(i % 2 == 0, add(x["a"], x["b"], i)).otherwise(x["a"]).alias("a"), F.when(i % 2 == 1, add(x["b"], x["a"], i)).otherwise(x["b"]).alias("b")
    )
    octets = lambda x: F.concat_ws(".", F.floor(x["a"] / 256), x["a"] % 256, F.floor(x["b"] / 256), x["b"] % 256)
    return F.aggregate(F.sequence(F.lit(0), F.lit(5)), F.struct(pair(0).alias("a"), pair(2).alias("b")), step, octets)


def _iban(account: Column, key: str) -> Column:
    """New check digits and digits of an account number; its country and letters stay."""
    country, old = F.substring(account, 1, 2), F.substring(account, 5, 40)
    new = _permuted(F.regexp_replace(old, r"\D", ""), key)
    value = lambda c: F.when(c.rlike(r"\d"), c.cast("int")).otherwise(F.ascii(c) - 55)
    rest = lambda r, c: F.pmod(r * F.when(c.rlike(r"\d"), 10).otherwise(100) + value(c), F.lit(97))
    whole = F.concat(_filled(old, new), country, F.lit("00"))
    return F.concat(F.lpad((98 - F.aggregate(F.split(whole, ""), F.lit(0), rest)).cast("string"), 2, "0"), new)


def _letters(value: Column, key: str) -> Column:
    """Each digit and letter drawn anew; the start that tells the service stays."""
    start = F.regexp_extract(value, f"^(?:{KEY_START})", 0)
    drawn = lambda i, base, n: F.char(base + F.pmod(_hash(key, value, i), F.lit(n)))
    one = lambda c, i: (
        F.when(c.rlike("[0-9]"), drawn(i, 48, 10)).when(c.rlike("[A-Z]"), drawn(i, 65, 26)).when(c.rlike("[a-z]"), drawn(i, 97, 26)).otherwise(c)
    )
    return F.concat(start, F.array_join(F.transform(F.split(F.substring(value, F.length(start) + 1, F.length(value)), ""), one), ""))


def _spoken(seed: Column, n: int) -> Column:
    """``n`` syllables chosen by the digits of ``seed``, of some 350 each."""
    pick = lambda letters, i: F.substring(F.lit(letters), F.pmod(F.shiftright(F.xxhash64(seed, F.lit(i // 3)), 16 * (i % 3)), F.lit(len(letters))).cast("int") + 1, F.lit(1))
    return F.replace(F.concat(*(pick(letters, 3 * i + k) for i in range(n) for k, letters in enumerate((CONSONANTS, VOWELS, ENDS)))), F.lit(" "), F.lit(""))


def _drawn(value: Column, of_kind: Column, key: str, longer: Column | None = None) -> Column:
    """The surrogate of an e-mail address or a word of a name; ``longer`` tells which surrogates are too short."""
    seed = _hash(key, value)
    ending = F.when(value.isin(FEMALE) | value.endswith("a"), F.lit("a")).when(value.isin(MALE), F.lit("o")).otherwise(F.lit("e"))
    stem = lambda n, more: F.concat(_spoken(seed, n), more, F.substring(F.lit(CONSONANTS), F.pmod(seed, F.lit(len(CONSONANTS))).cast("int") + 1, F.lit(1)))
    name = lambda more: F.concat(stem(4, more), ending)
    email = lambda more: F.concat(_spoken(seed, 5), more, F.lit("."), F.pmod(seed, F.lit(10**6)).cast("string"), F.lit("@mail.example.org"))
    either = lambda more: F.when(of_kind == "email", email(more)).otherwise(name(more))
    new = either(F.lit(""))
    return new if longer is None else F.when(new.isin(longer), either(_spoken(_hash(key + "longer", value), 6))).otherwise(new)


def _in_script(word: Column, new: Column) -> Column:
    """``new`` in the script and case of ``word``."""
    for script, letters in SCRIPTS.items():
        new = F.when(word.rlike(rf"\p{{Is{script}}}"), F.translate(new, CONSONANTS + VOWELS, letters)).otherwise(new)
    return F.when(F.upper(word) == word, F.upper(new)).otherwise(F.initcap(new))


def surrogate(value: Column, of_kind: Column, key: str, longer: list[str] | None = None) -> Column:
    """The surrogate of a canonical entity, in canonical form. ``longer`` lists surrogates that clash."""
    secret = F.concat(F.sha2(F.concat(F.lit(key + "0"), value), 256), F.sha2(F.concat(F.lit(key + "1"), value), 256))
    groups = F.regexp_replace(F.substring(F.sha2(F.concat(F.lit(key), value), 256), 1, 24), "(?<=.)(?=(?:.{4})+$)", ":")
    return (
        F.when(of_kind == "email", _drawn(value, of_kind, key, longer))
        .when(of_kind == "secret", F.substring(secret, F.lit(1), F.length(value)))
        .when(of_kind == "access_key", _letters(value, key))
        .when(of_kind == "ip", _address(value, key))
        .when(of_kind == "ipv6", F.concat(F.lit("2001:db8:"), groups))
        .when(of_kind == "iban", _iban(value, key))
        .when(of_kind == "card", _card(value, key))
        .otherwise(_permuted(value, key))
    )


def _filled(entity: Column, digits: Column) -> Column:
    """``entity`` with its digits replaced by ``digits`` in turn."""
    return F.aggregate(
        F.split(entity, ""),
        F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
        lambda x, c: F.struct(
            F.concat(x["text"], F.when(c.rlike(r"\d"), F.substring(digits, x["next"], F.lit(1))).otherwise(c)).alias("text"),
            (x["next"] + c.rlike(r"\d").cast("int")).alias("next"),
        ),
        lambda x: x["text"],
    )


def _formatted(entity: Column, of_kind: Column, new: Column) -> Column:
    """Write a canonical surrogate in the format of the entity it stands for."""
    country = F.regexp_extract(entity, COUNTRY, 0)
    number = F.concat(country, _filled(F.regexp_replace(entity, COUNTRY, ""), new))
    capital = F.when((F.upper(entity) == entity) & (F.lower(entity) != entity), F.upper(new)).otherwise(new)
    return F.when(of_kind.isin("phone", "card", "id_number", "iban"), number).when(of_kind == "access_key", new).otherwise(capital)


def _found(text: Column) -> Column:
    """The entities of a text in order, but for names; texts that can't hold any are not searched."""
    return F.when(text.rlike("[@0-9]"), F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)))


def _name_words(text: Column) -> Column:
    """The different words of all names with a title."""
    starts = [t for t in TITLES if not any(t != s and t.startswith(s) for s in TITLES)]
    may = reduce(or_, (F.contains(text, F.lit(t)) for t in starts))
    names = F.transform(F.regexp_extract_all(text, F.lit(NAME), F.lit(0)), lambda n: F.regexp_replace(n, f"^{TITLE}", ""))
    words = F.regexp_extract_all(F.array_join(names, " "), F.lit(NAME_WORD), F.lit(0))
    return F.when(may, F.array_distinct(words)).otherwise(F.array().cast("array<string>"))


def _joined(gaps: Column, between: Column) -> Column:
    return F.array_join(F.zip_with(gaps, between, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")


def entities(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every distinct (kind, value) found in the texts; for names, every word."""
    of_kind = lambda x: F.struct(kind(x).alias("kind"), x.alias("value"))
    found = F.transform(F.coalesce(_found(F.col(text)), F.array().cast("array<string>")), of_kind)
    names = F.transform(_name_words(F.col(text)), lambda w: F.struct(F.lit("name").alias("kind"), w.alias("value")))
    each = docs.select(F.inline(F.concat(found, names)))
    return each.select("kind", F.when(F.col("kind") == "name", F.lower("value")).otherwise(canonical(F.col("value"), F.col("kind"))).alias("value")).distinct()


def clashes(found: DataFrame, key: str) -> list[str]:
    """Surrogates that more than one e-mail address or name would get: about one in 10**12 pairs of names."""
    drawn = found.where(F.col("kind").isin("email", "name")).select(_drawn(F.col("value"), F.col("kind"), key).alias("new"))
    return [r["new"] for r in drawn.groupBy("new").count().where("count > 1").collect()]


def replace(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; ``count`` names a column for the number of changes."""
    longer = clashes(entities(docs, text), key) or None

    # One step at a time, so that no part of an entity's surrogate is worked out twice.
    steps = (
        lambda x: F.struct(x.alias("entity"), kind(x).alias("kind")),
        lambda x: F.struct(x["entity"], x["kind"], canonical(x["entity"], x["kind"]).alias("value")),
        lambda x: F.struct(x["entity"], x["kind"], surrogate(x["value"], x["kind"], key, longer).alias("new")),
        lambda x: _formatted(x["entity"], x["kind"], x["new"]),
    )
    found = docs.select(F.struct("*").alias("row"), _found(F.col(text)).alias("found"))
    new, old = F.col("found"), F.col("row").getField(text)
    for step in steps:
        new = F.transform(new, step)
    plain = F.when(F.size("found") > 0, _joined(F.split(old, ENTITY, -1), new)).otherwise(old)

    named = found.select("row", F.coalesce(F.size("found"), F.lit(0)).alias("n"), plain.alias("new"))
    words = _name_words(F.col("new"))
    either = F.array_join(F.concat(words, F.transform(words, F.upper)), "|")
    pattern = F.when(F.size(words) > 0, F.concat(F.lit(r"(?<![\p{L}\p{N}_])(?:"), either, F.lit(r")(?![\p{L}\p{N}_])"))).otherwise(F.lit("(?!)"))
    named = named.select("row", "n", "new", pattern.alias("names"))
    mentions = F.when(F.col("names") != "(?!)", F.regexp_extract_all("new", F.col("names"), F.lit(0)))
    named = named.select("row", "n", "new", "names", mentions.alias("mentions"))
    drawn = F.transform("mentions", lambda w: _in_script(w, _drawn(F.lower(w), F.lit("name"), key, longer)))
    replaced = F.when(F.size("mentions") > 0, _joined(F.split("new", F.col("names"), -1), drawn)).otherwise(F.col("new"))
    columns = [(replaced if c == text else F.col("row").getField(c)).alias(c) for c in docs.columns]
    if count:
        columns.append((F.greatest(F.col("n"), F.lit(0)) + F.greatest(F.coalesce(F.size("mentions"), F.lit(0)), F.lit(0))).cast("long").alias(count))
    return named.select(columns)
