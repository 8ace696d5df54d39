"""Replace personal data in texts by keyed surrogates of the same kind.

Every value is replaced by another one of the same format: letters stay
letters of the same script, digits stay digits, names keep their gender, phone
numbers their country, addresses their kind of network and card numbers their
brand and a valid check digit. The replacement is a keyed one-to-one mapping, so
equal values get equal surrogates in all documents, and different values different
ones, without any exchange between documents. Who knows the key can turn the
mapping back, so it has to be kept as secret as the data.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
import secrets
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamdex.sources.tables import DOCUMENTS, read_table

# Letters that may replace each other, by script and sound.
LETTERS = (
    "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäëïöü",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ",
    "王李张刘陈杨黄赵吴周徐孙马朱胡郭何高林罗郑梁谢宋唐许韩冯邓曹彭曾", "伟芳娜敏静丽强磊军洋勇艳杰娟涛明超秀霞平刚桂英华玉兰红建国文志",
)
# Scripts whose letters are exchanged within one range; those of others within 128 neighbouring characters.
WIDE_SCRIPTS = {"CJK": range(0x4E00, 0xA000), "HANGUL": range(0xAC00, 0xD7A4)}
# Given names by script and gender.
GIVEN_NAMES = {
    "latin male": (
        "James John Robert Michael David Richard Thomas Charles Daniel Matthew Peter Paul Mark Carlos Pierre Hans Jürgen Antonio "
        "William Joseph Christopher Anthony Donald Steven Stephen Andrew Kenneth Joshua Kevin Brian George Edward Ronald Timothy Jason Jeffrey "
        "Ryan Jacob Gary Nicholas Eric Jonathan Larry Justin Scott Brandon Benjamin Samuel Gregory Alexander Patrick Jack Dennis Jerry Tyler "
        "Aaron Jose Adam Nathan Henry Douglas Zachary Kyle Noah Ethan Jeremy Walter Keith Roger Terry Sean Gerald Carl Harold Dylan Arthur "
        "Lawrence Jesse Bryan Billy Bruce Gabriel Joe Logan Alan Juan Albert Willie Elijah Wayne Randy Vincent Liam Oliver Lucas Mason Oscar "
        "Simon Martin Philip Phillip Hugo Leo Felix Max Ian Graham Nigel Stuart Colin Neil Derek Craig Tom Tim Jim Bob Mike Dave Steve Chris "
        "Luis Miguel Jorge Pedro Manuel Francisco Javier Diego Pablo Fernando Sergio Rafael Alejandro Andrés José Jesús João Paulo Tiago "
        "Jean Jacques François Michel Philippe Alain Louis Antoine Nicolas Julien Olivier Laurent Stéphane Guillaume Thierry "
        "Klaus Wolfgang Stefan Andreas Matthias Uwe Dieter Günter Heinz Karl Friedrich Jens Sven Lars Erik Anders Johan Björn Olaf Nils "
        "Giovanni Giuseppe Marco Luca Francesco Alessandro Andrea Matteo Lorenzo Roberto Paolo Mario Jan Piotr Krzysztof Tomasz Marek Pavel "
        "Mehmet Mustafa Ahmet Ali Hassan Hussein Omar Ibrahim Mohammed Muhammad Ahmed Yusuf Raj Rahul Amit Sanjay Vijay Arjun Wei Hiroshi Kenji"
    ),
    "latin female": (
        "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Nancy Laura Julia Sophie Claire Ingrid Carmen Lucía "
        "Emily Lisa Betty Margaret Sandra Ashley Kimberly Donna Michelle Carol Amanda Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen "
        "Amy Angela Shirley Anna Brenda Pamela Emma Nicole Helen Samantha Katherine Christine Debra Rachel Carolyn Janet Catherine Maria Heather "
        "Diane Ruth Julie Olivia Joyce Victoria Kelly Christina Lauren Joan Evelyn Judith Megan Cheryl Andreia Hannah Jacqueline Martha Gloria "
        "Teresa Ann Sara Madison Frances Kathryn Janice Abigail Alice Judy Sophia Denise Amber Doris Marilyn Danielle Beverly Isabella Theresa "
        "Diana Natalie Brittany Charlotte Marie Kayla Alexis Lori Jane Kate Lucy Ellen Fiona Louise Chloe Zoe Mia Ella Amelia Isabel Eleanor "
        "Sofia Ana Elena Marta Pilar Rosa Lucia María Cristina Beatriz Raquel Silvia Paula Inés Camille Isabelle Nathalie Sylvie Monique Valérie "
        "Hélène Céline Amélie Chantal Brigitte Ursula Petra Sabine Monika Renate Heike Katrin Anja Greta Astrid Karin Birgit Sigrid Freya Liv "
        "Giulia Chiara Francesca Valentina Federica Agnieszka Katarzyna Małgorzata Ewa Fatima Aisha Ayşe Fatma Zeynep Leila Layla Priya Anjali "
        "Sunita Deepa Lakshmi Mei Yuki Sakura Keiko Yoko"
    ),
    "cyrillic male": (
        "Иван Пётр Сергей Алексей Дмитрий Николай Андрей Михаил Владимир Юрий Александр Максим Артём Евгений Виктор Игорь Олег Павел Роман "
        "Константин Антон Денис Кирилл Илья Василий Григорий Борис Анатолий Вячеслав Станислав Фёдор Егор Никита Тарас Богдан"
    ),
    "cyrillic female": (
        "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Людмила Анастасия Дарья Юлия Виктория Ксения Галина Валентина Марина "
        "Нина Оксана Алина Полина Александра Евгения Лариса Тамара Зинаида Алёна Софья Варвара"
    ),
    "greek male": "Γιώργος Νίκος Δημήτρης Κώστας Γιάννης Παναγιώτης Βασίλης Χρήστος Θανάσης Μιχάλης Αντώνης Σπύρος Στέλιος Ανδρέας Πέτρος",
    "greek female": "Μαρία Ελένη Κατερίνα Βασιλική Σοφία Αγγελική Γεωργία Δήμητρα Ιωάννα Αναστασία Χριστίνα Ευαγγελία Κωνσταντίνα Άννα Ειρήνη",
}
# Scripts without capitals don't show which word after a name belongs to it, so there the given name stands alone.
UNCASED_NAMES = {
    "arabic male": "محمد أحمد محمود مصطفى إبراهيم يوسف عبدالله",
    "arabic female": "فاطمة عائشة مريم زينب خديجة ياسمين",
    "hebrew male": "משה אברהם יצחק יעקב דוד יוסף שמואל",
    "hebrew female": "רחל רבקה מרים אסתר תמר יעל",
}
# Forms of address that announce a name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Señor Señora Господин Госпожа Κύριος Κυρία السيد السيدة מר גברת"
# Endings of surnames that show the gender.
SURNAME_ENDINGS = ("ова", "ева", "ина", "ская", "ов", "ев", "ин", "ский")

# Words that headings write with a capital after a word that is also a given name.
NO_SURNAMES = set(
    "A An The And Or But Nor Of In On At To For From By With Without About After Before Between Into Over Under Up Down Out Off As Is Are "
    "Was Were Be Been Has Have Had Do Does Did Will Would Can Could May Might Must Shall Should Not No Yes If Then Than When While Where "
    "Why How What Which Who This That These Those It Its He She They We You I My Your His Her Our Their Me Him Them Us All Any Some "
    "Der Die Das Den Dem Des Ein Eine Und Oder Aber Im Am Zum Zur Von Vom Mit Für Auf Aus Bei Nach Ist Sind War Nicht "
    "Le La Les Un Une Et Ou Mais Du Au Aux En Dans Pour Par Sur Avec Est Sont "
    "El Los Las Una Y O Pero Del Al Con Por Para Sobre Es Son И Или Но В На С По Из От Для Не Это Και Ή Το Η Ο Στο Με Για Από".split()
)

NAME_LISTS = {name: names.split() for names in (*GIVEN_NAMES.values(), *UNCASED_NAMES.values()) for name in names.split()}
CASED, UNCASED = (" ".join(table.values()).split() for table in (GIVEN_NAMES, UNCASED_NAMES))
CAPITALISED = r"[^\W\d_a-zà-öø-ÿа-яёα-ω](?:[^\W\d_]{1,39}|(?<=[\u4e00-\u9fff]))"
# The first letters come first, so that most words need no look at the lists.
NAME = re.compile(
    rf"\b(?=[{''.join(sorted({w[0] for w in (*TITLES.split(), *NAME_LISTS)}))}])(?:(?:{'|'.join(TITLES.split())})\b\.? {CAPITALISED}(?: {CAPITALISED})?"
    rf"|(?:{'|'.join(CASED)}) {CAPITALISED}|(?:{'|'.join(UNCASED)})\b)"
)
EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63}){1,8}")
# Hexadecimal keys, other long mixtures of letters and digits, access keys in capitals, and bank account numbers.
SECRET = re.compile(
    r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])"
    r"(?:[0-9a-f]{24,}|[0-9A-F]{24,}|[A-Za-z0-9]{32,}|[A-Z0-9]{20,}|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30})(?![A-Za-z0-9])"
)
ADDRESS = re.compile(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)")
# Eight groups, or fewer around a double colon.
ADDRESS_6 = re.compile(
    r"(?<![\w:.])(?=[a-f:]{0,39}[0-9])(?:(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}|(?:[0-9a-f]{1,4}:){1,6}(?::[0-9a-f]{1,4}){1,6}"
    r"|(?:[0-9a-f]{1,4}:){2,7}:|:(?::[0-9a-f]{1,4}){2,7})(?![\w:])", re.I | re.A
)
NATIONAL_ID = re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])")
CARD = re.compile(r"(?<![\d.-])[2-6](?:[ -]?\d){12,18}(?![\d-])")
PHONE = re.compile(
    r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\) ?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}([.-])\d{3}\1\d{4})(?!\w)"
)

# Country codes have one, two or three digits.
COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
PRIVATE_NETWORKS = [ipaddress.IPv4Network(n) for n in ("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16")]
VERSION = re.compile(r"(?:\bv|\bver\.?|\bversion|\brelease|\bbuild)[ :=]*$", re.I)


def _shuffled(value: int, size: int, key: bytes, back: bool = False) -> int:
    """Keyed permutation of the numbers below ``size``: a Feistel network, repeated until it lands below."""
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for i in reversed(range(6)) if back else range(6):
            mixed = right if not back else left
            digest = hashlib.blake2b(mixed.to_bytes(half // 8 + 1, "little"), key=key, salt=bytes([i]), digest_size=min(64, half // 8 + 1)).digest()
            noise = int.from_bytes((digest * (half // 512 + 1))[: half // 8 + 1], "little") & mask
            left, right = (right ^ noise, left) if back else (right, left ^ noise)
        value = left << half | right
        if value < size:
            return value


def _moved(value: int, size: int, key: bytes) -> int:
    """Keyed one-to-one mapping of the numbers below ``size`` that leaves none of them in place."""
    if size < 2:
        return value
    step = 1 + int.from_bytes(hashlib.blake2b(b"step", key=key, digest_size=16).digest(), "little") % (size - 1)
    return _shuffled((_shuffled(value, size, key) + step) % size, size, key, back=True)


def _plain(c: str) -> bool:
    """Whether the character is in lower case, if its script has cases, and keeps its length in upper case."""
    return c.lower() == c and len(c.upper()) == 1 and c.upper().lower() == c


@lru_cache(maxsize=10_000)
def _alphabet(c: str) -> str:
    """The letters or digits that may replace ``c``; each of them has the same alphabet."""
    if known := next((s for s in (*LETTERS, "0123456789") if c in s), ""):
        return known
    if not c.isalnum() or not _plain(c):
        return ""
    script, kind = unicodedata.name(c, "").split(" ")[0].split("-")[0], unicodedata.category(c)
    near = WIDE_SCRIPTS.get(script, ())
    near = near if ord(c) in near else range(ord(c) & ~127, (ord(c) | 127) + 1)
    like = (x for x in map(chr, near) if unicodedata.category(x) == kind and unicodedata.name(x, "").split(" ")[0].split("-")[0] == script)
    return "".join(x for x in like if _plain(x) and not any(x in s for s in (*LETTERS, "0123456789")))


def _respelt(text: str, key: bytes) -> str:
    """Letters and digits of ``text`` exchanged within their class; case and all else stay."""
    lower = [c.lower() if len(c.lower()) == 1 else c for c in text]
    sets = [_alphabet(c) for c in lower]
    value, size = 0, 1
    for c, letters in zip(lower, sets, strict=True):
        if letters:
            value, size = value * len(letters) + letters.index(c), size * len(letters)
    value, out = _moved(value, size, key), []
    for c, letters in zip(reversed(text), reversed(sets), strict=True):
        if letters:
            value, at = divmod(value, len(letters))
            out.append(letters[at].upper() if c.isupper() else letters[at])
        else:
            out.append(c)
    return "".join(reversed(out))


def _new_email(text: str, key: bytes) -> str:
    name, _, domain = text.lower().partition("@")
    host, dot, end = domain.rpartition(".")
    return _respelt(f"{name}@{host}", key) + dot + end


def _network(value: int) -> object:
    """The private network of an IPv4 address; None if it is public and "" if it belongs to nobody."""
    address = ipaddress.IPv4Address(value)
    private = next((n for n in PRIVATE_NETWORKS if address in n), None)
    return private if private or address.is_global else ""


def _new_address(text: str, key: bytes) -> str:
    value = int(ipaddress.IPv4Address(text))
    network = _network(value)
    if network:
        first = int(network.network_address)
        return str(ipaddress.IPv4Address(first + _moved(value - first, network.num_addresses, key)))
    new = _moved(value, 1 << 32, key)
    while _network(new) is not None:  # on along the mapping until the address is public again
        new = _moved(new, 1 << 32, key)
    return str(ipaddress.IPv4Address(new))


def _check_digit(digits: str) -> int:
    """The digit that completes a card number (Luhn)."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[::-1][::2])
    return -(sum(doubled) + sum(map(int, digits[::-1][1::2]))) % 10


def _new_card(text: str, key: bytes) -> str:
    """The first digit, which tells the brand, stays, and the last one is the check digit."""
    digits = re.sub(r"\D", "", text)
    new = digits[0] + _respelt(digits[1:-1], key)
    left = iter(new + str(_check_digit(new)))
    return "".join(next(left) if c.isdigit() else c for c in text)


def _new_phone(text: str, key: bytes) -> str:
    country = m[0] if (m := COUNTRY.match(text)) else ""
    return country + _respelt(text[len(country) :], key)


def _new_address_6(text: str, key: bytes) -> str:
    """The colons stay where they are."""
    digits = text.replace(":", "")
    new = iter(f"{_moved(int(digits, 16), 16 ** len(digits), key):0{len(digits)}x}")
    return "".join(c if c == ":" else next(new) for c in text)


def _new_secret(text: str, key: bytes) -> str:
    """Hexadecimal secrets stay hexadecimal, in the same case."""
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", text):
        new = f"{_moved(int(text, 16), 16 ** len(text), key):0{len(text)}x}"
        return new if text == text.lower() else new.upper()
    return _respelt(text, key)


def _new_name_part(word: str, key: bytes) -> str:
    if names := NAME_LISTS.get(word):
        return names[_moved(names.index(word), len(names), key)]
    end = next((e for e in SURNAME_ENDINGS if word.endswith(e) and len(word) > len(e) + 1), "")
    return _respelt(word[: len(word) - len(end)], key) + end


KINDS: tuple[tuple[str, re.Pattern, Callable[[str, bytes], str]], ...] = (
    ("email", EMAIL, _new_email),
    ("secret", SECRET, _new_secret),
    ("ip_address", ADDRESS, _new_address),
    ("ip6_address", ADDRESS_6, _new_address_6),
    ("national_id", NATIONAL_ID, _respelt),
    ("card", CARD, _new_card),
    ("phone", PHONE, _new_phone),
)


@lru_cache(maxsize=100_000)
def surrogate(kind: str, value: str, key: bytes, turn: int = 0) -> str:
    """The replacement of one value; another ``turn`` gives another mapping."""
    make = _new_name_part if kind == "name" else next(f for k, _, f in KINDS if k == kind)
    return make(value, hashlib.blake2b(f"{kind} {turn}".encode(), key=key, digest_size=32).digest())


def _is_personal(text: str, start: int, end: int, kind: str) -> bool:
    """Whether a match of the kind's pattern can belong to somebody."""
    if kind == "card":
        digits = re.sub(r"\D", "", text[start:end])
        return (len(digits) > 13 or digits[0] == "4") and _check_digit(digits[:-1]) == int(digits[-1])
    if kind == "ip_address":
        known = _network(int(ipaddress.IPv4Address(text[start:end]))) != ""
        return known and not VERSION.search(text, max(0, start - 12), start)
    return True


def _name_parts(text: str) -> set[str]:
    """The words of all names in ``text``.

    A word that the text also has in lower case, or that no surname is spelt like,
    isn't a name, and a given name before such a word isn't sure to be one either.
    """
    parts: set[str] = set()
    ordinary: dict[str, bool] = {}

    def is_ordinary(word: str) -> bool:
        if word not in ordinary:
            small = word.lower()
            ordinary[word] = word in NO_SURNAMES or (small != word and small in text and bool(re.search(rf"\b{re.escape(small)}\b", text)))
        return ordinary[word]

    for m in NAME.finditer(text):
        title, *words = re.findall(r"[^\W\d_]+", m[0])
        if title in TITLES.split():
            parts.update(w for i, w in enumerate(words) if w not in NO_SURNAMES and not (i and is_ordinary(w)))
        elif not any(map(is_ordinary, words)):
            parts.update(words if is_ordinary(title) else [title, *words])
    return parts


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Places (start, end, kind) of personal data in order; where two overlap, the first one stays."""
    found: list[tuple[int, int, str]] = []
    has_digit = re.search(r"\d", text) is not None
    for kind, pattern, _ in KINDS:
        if "@" in text if kind == "email" else has_digit:
            found += [(*m.span(), kind) for m in pattern.finditer(text) if _is_personal(text, *m.span(), kind)]
    if parts := _name_parts(text):  # the same person may be named again by one part of the name
        found += [(*m.span(), "name") for m in re.finditer(rf"\b(?:{'|'.join(sorted(map(re.escape, parts)))})\b", text)]
    order = [kind for kind, _, _ in KINDS] + ["name"]
    clear, last = [], 0
    for start, end, kind in sorted(found, key=lambda x: (x[0], order.index(x[2]))):
        if start >= last:
            clear.append((start, end, kind))
            last = end
    return clear


def replace_entities(text: str | None, key: bytes) -> tuple[str | None, int]:
    """The text with surrogates, and how many places were replaced.

    If two different values of a document got the same surrogate, the later one
    is drawn again until all are distinct.
    """
    places = find_entities(text) if text else []
    if not places:
        return text, 0
    given: dict[tuple[str, str], str] = {}
    used: set[str] = set()
    out, last = [], 0
    for start, end, kind in places:
        value = text[start:end]
        same = (kind, value.lower() if kind in ("email", "ip6_address") else value)
        if same not in given:
            turn = 0
            while (new := surrogate(*same, key, turn)) in used or new == same[1] and turn < 99:
                turn += 1
            given[same] = new
            used.add(new)
        out += [text[last:start], given[same]]
        last = end
    return "".join([*out, text[last:]]), len(places)


def surrogate_key(spark: SparkSession) -> str:
    """The key in the session's setting ``spark.spamdex.surrogateKey``, or a new random one."""
    return spark.conf.get("spark.spamdex.surrogateKey", None) or secrets.token_hex(32)


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all other columns stay.

    Null and empty texts stay as they are. The same ``key`` gives the same
    surrogates in every run.
    """
    secret = hashlib.blake2b(key.encode()).digest()

    @F.pandas_udf("string")
    def replaced(texts: pd.Series) -> pd.Series:
        return pd.Series([replace_entities(t, secret)[0] for t in texts], dtype=object)

    return docs.withColumn("text", replaced("text"))


def surrogate_texts(docs: DataFrame, key: str) -> DataFrame:
    """One row per document: doc_id, the text with surrogates and n_replaced, the places changed."""
    secret = hashlib.blake2b(key.encode()).digest()

    @F.pandas_udf("struct<text: string, n_replaced: long>")
    def replaced(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([replace_entities(t, secret) for t in texts], columns=["text", "n_replaced"]).astype({"text": object})

    return docs.select("doc_id", replaced("text").alias("new")).select("doc_id", "new.*")


def documents_with_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table's texts with personal data replaced, with the session's key."""
    return surrogate_texts(read_table(spark, root, DOCUMENTS), surrogate_key(spark))
