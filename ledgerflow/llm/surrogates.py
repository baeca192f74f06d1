"""Personal data replaced by keyed surrogates of the same type and form.

The same value gets the same surrogate in every document (coreference), and two
values never share one (distinctness). Both follow from the cipher: it moves
every letter and digit within its own alphabet, by a shift that depends on the
key and on all characters before it, in two passes of opposite direction. The
step can be reversed, so that it cannot map two values to one, and it always changes the last
letter or digit it sees, so that no value stands for itself. Case, script,
punctuation and length stay as they are. Titles stay in front of names, and so do a final
vowel and with it the usual gender of a name.

Names are found after a title or by a common given name, with all name words that follow. Each of their words has a
surrogate of its own, so that a first or last name that stands alone elsewhere in the text gets the same one.
Names with neither a title nor a listed given name anywhere in their text are not found.

:func:`replace_distinctly` checks the distinctness over a whole corpus and draws again if it is broken.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed

TITLES = ["Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Señor", "Señora", "Sr", "Sra", "Madame", "Monsieur", "Mme"]
#: Common given names, without those that are also everyday words.
GIVEN = """
    Adam Agnieszka Ahmed Alejandro Alessandro Alexander Alexandra Alice Amelia Ana Andrea Andreas Andrew Andrzej Angela Anita Anna
    Anne Antoine Antonio Barbara Beatriz Benjamin Bernd Birgit Boris Brian Camille Carla Carlos Carmen Caroline Catherine Charles
    Christian Christina Christine Christopher Claire Claudia Daniel Daniela David Deborah Dennis Diego Dieter Dimitris Dmitri
    Dorothy Edward Elena Eleni Elisabeth Elizabeth Emily Emma Eric Eva Fatima Felix Fernando Florian Francesca Francesco Francisco
    François Frédéric Gabriel George Georgios Gerhard Giovanni Giulia Giuseppe Hannah Hans Heike Heinz Helen Helga Henry Ibrahim
    Ingrid Isabel Isabella Jacques James Jan Javier Jean Jennifer Jessica Joanna Johann Johannes John Jonas Jorge José Joseph
    Joshua Juan Julia Julie Jürgen Karen Karin Katarzyna Katharina Kathleen Kevin Klaus Krzysztof Larissa Laura Léa Lena Leon Linda
    Lisa Louis Lucas Lucía Luis Łukasz Magdalena Małgorzata Manfred Manuel Marco Marcus Margaret María Maria Marie Mario Markus Marta
    Martin Mateusz Matthew Max Mehmet Michael Michel Miguel Mohamed Mohammed Monika Nancy Natalia Nathalie Nicholas Nicolas Nicole
    Nikolaos Oliver Olivia Pablo Patricia Patrick Paul Paula Pedro Peter Petra Philippe Pierre Piotr Rachel Rafael Raúl Rebecca
    Renate Richard Robert Roberto Ryan Sabine Samuel Sandra Sara Sarah Sebastian Sergei Sofia Sophie Stefan Stephanie Stephen
    Steven Susan Susanne Svetlana Sylvie Teresa Thomas Timothy Tobias Tomasz Ursula Uwe Vladimir Walter William Wolfgang Yusuf
    Александр Алексей Анастасия Андрей Анна Борис Виктор Владимир Дмитрий Екатерина Елена Иван Игорь Ирина Мария Михаил
    Наталья Николай Ольга Павел Светлана Сергей Татьяна Юрий Γιώργος Γιάννης Δημήτρης Ελένη Κώστας Μαρία Νίκος
""".split()


def _any_of(words: list[str]) -> str:
    """Pattern of ``words``, by first letter, so that most other words are ruled out in one step."""
    rests: dict[str, list[str]] = {}
    for word in words:
        rests.setdefault(word[0], []).append(word[1:])
    return "(?:" + "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in rests.items()) + ")"


OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
END = r"(?![\p{L}\p{N}])"
PARTICLES = "von|van|zu|de|der|den|del|della|di|da|dos|du|la|le|bin|al|el"
CAPITALISED = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}+(?:\p{Lu}\p{Ll}+)*+"  # Anna, O'Brien, McDonald
PART = f"{CAPITALISED}(?:-{CAPITALISED})*+{END}"
CAPITALS = rf"\p{{Lu}}(?:['’]\p{{Lu}})?\p{{Lu}}++(?:-\p{{Lu}}{{2,}}+)*+{END}"
#: A further word of a name, after initials and particles: "Schmidt", "F. Kennedy", "van der Berg".
NEXT = rf" (?:\p{{Lu}}\. ?)*+(?:(?:{PARTICLES}) )*+{PART}"
#: Given names and titles in capitals, without those that are other words then.
IN_CAPITALS = [name.upper() for name in GIVEN if name not in ("Christian", "Jan", "Max")]
TITLES_IN_CAPITALS = ["MR", "MRS", "DR", "PROF", "HERR", "FRAU", "SEÑOR", "SEÑORA", "MADAME", "MONSIEUR"]
#: A number right after one of these words is not a phone number.
NUMBERED = "order|invoice|ticket|item|article|parcel|tracking|bestellung|rechnung|pedido|factura|commande|facture"
NOT_NUMBERED = rf"(?<!(?i:{NUMBERED})(?: (?i:no|nr|number|id)\.?)?[ ,:#]{{1,3}})"
#: Pattern of each kind of personal data, from the start of a word. Earlier kinds win where two could start.
KINDS = {
    "email": r"[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    "secret": rf"(?:[0-9a-f]{{32,128}}+|[0-9A-F]{{32,128}}+){END}",
    "ip": rf"(?:{OCTET}\.){{3}}{OCTET}(?!\.?[\p{{L}}\p{{N}}])",
    "iban": rf"(?=[A-Z]{{2}}[0-9]{{2}}(?:[ A-Z]{{0,10}}[0-9]){{6}})[A-Z]{{2}}[0-9]{{2}}(?: ?[0-9A-Z]{{4}}){{2,7}}(?: ?[0-9A-Z]{{1,3}})?{END}",
    "card": rf"[0-9]{{4}}(?<gap>[ -]?)[0-9]{{4}}\k<gap>[0-9]{{4}}\k<gap>[0-9]{{1,7}}{END}",
    "phone": rf"(?:\+[0-9]{{1,3}}[ .-]?)?(?:\([0-9]{{2,4}}\) ?|[0-9]{{3}}[ .-])[0-9]{{3,4}}[ .-][0-9]{{3,4}}{END}",
    "long phone": rf"\+[0-9]{{1,3}}(?:[ .-]?[0-9]{{2,4}}){{3,5}}{END}",
    "social security": rf"[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{END}",
    "plain phone": rf"(?<![0-9][.,])(?=[0-9]{{10}}){NOT_NUMBERED}(?:[2-9][0-9]{{9}}|0[0-9]{{9,10}}){END}",
    "name": rf"{_any_of(TITLES)}\.?(?:{NEXT})++",
    "given name": rf"{_any_of(GIVEN)}{END}(?:-{PART})?(?:{NEXT})*+",
    "name in capitals": rf"(?=\p{{Lu}}{{2}}){_any_of(TITLES_IN_CAPITALS + IN_CAPITALS)}\.?(?: {CAPITALS})++",
}
#: Besides, any other capitalised word, which may be part of a name found elsewhere in the text.
WORD = f"(?:{PART}|{CAPITALS})"
#: Such a word that isn't a given name itself.
LONE = f"^(?!{_any_of(GIVEN + IN_CAPITALS)}$){WORD}$"
ENTITY = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(KINDS.values())}|{WORD})"
TITLE = rf"^{_any_of(TITLES + TITLES_IN_CAPITALS)}\.? "
HEXADECIMAL = "^[0-9a-fA-F]{32,}$"
#: All that a name can consist of; no other kind does without digits and "@".
NAME = rf"^(?!{HEXADECIMAL})\p{{Lu}}[\p{{L}} .'’-]+$"


def _letters(first: int, last: int) -> str:
    """The small letters of a range of code points that have one capital of their own."""
    letters = map(chr, range(first, last + 1))
    return "".join(c for c in letters if c.islower() and len(c.upper()) == 1 and c.upper() != c and c.upper().lower() == c)


VOWELS, CONSONANTS = "aeiou", "bcdfghjklmnpqrstvwxyz"
#: Accented Latin, Greek, Cyrillic (Russian and other letters), Armenian and Latin with further accents.
OTHERS = [_letters(0xDF, 0xFE), _letters(0x100, 0x17E), _letters(0x3AC, 0x3CE).replace("ς", ""), _letters(0x430, 0x44F), _letters(0x450, 0x52F), _letters(0x561, 0x586), _letters(0x1E01, 0x1EFF)]
DIGITS = "0123456789"


def _pass(characters: Column, alphabets: Column, key: str, moves_first: bool) -> Column:
    """Shift each character within its alphabet by a keyed hash of the characters before it.

    With ``moves_first`` no shift is 0; without it, the first letter or digit stays.
    """
    seed = F.xxhash64(F.lit(key))
    state = seed if moves_first else F.lit(None).cast("long")
    start = F.struct(F.array().cast("array<string>").alias("out"), state.alias("state"))

    def step(done: Column, character: Column) -> Column:
        small = F.lower(character)

        def shifted(a: Column) -> Column:
            by = F.pmod(done["state"], F.length(a) - 1) + 1 if moves_first else F.coalesce(F.pmod(done["state"], F.length(a)), F.lit(0))
            return F.substring(a, F.pmod(F.instr(a, small) - 1 + by, F.length(a)).cast("int") + 1, F.lit(1))

        moved = F.get(F.transform(F.filter(alphabets, lambda a: F.instr(a, small) > 0), shifted), 0)
        return F.struct(
            F.concat(done["out"], F.array(F.coalesce(F.when(small == character, moved).otherwise(F.upper(moved)), character))).alias("out"),
            F.when(moved.isNull(), done["state"]).otherwise(F.xxhash64(seed, done["state"], small)).alias("state"),
        )

    return F.aggregate(characters, start, step)["out"]


def _cipher(text: Column, alphabets: Column, key: str) -> Column:
    """The last letter or digit moves in the first pass and stays in the second, so that the result is never ``text``."""
    forward = _pass(F.split(text, ""), alphabets, key, True)
    return F.array_join(F.reverse(_pass(F.reverse(forward), alphabets, key + "/back", False)), "")


def _address(ip: Column, key: str) -> Column:
    """Another address, by steps on the 32-bit number that can each be reversed."""
    parts = F.split(ip, r"\.")
    number = reduce(lambda n, k: n * 256 + parts[k].cast("long"), range(1, 4), parts[0].cast("long"))
    for turn in range(2):
        add = F.pmod(F.xxhash64(F.lit(f"{key}/{turn}")), F.lit(1 << 32))
        number = F.pmod(number * 1_664_525 + add, F.lit(1 << 32))
        number = number.bitwiseXOR(F.shiftright(number, 16))
    return F.concat_ws(".", *[F.pmod(F.shiftright(number, k), F.lit(256)).cast("string") for k in (24, 16, 8, 0)])


def surrogate(entity: Column, key: str) -> Column:
    """The replacement for one found entity."""
    # A country code or a title stays in front, and the last vowel of a name at its end.
    front = F.regexp_extract(entity, rf"^\+[0-9]{{1,3}}(?=[ .(-])|{TITLE}", 0)
    named = F.regexp_like(entity, F.lit(NAME))
    rest = entity.substr(F.length(front) + F.lit(1), F.length(entity) - F.length(front))
    parts = F.when(named, F.split(rest, "(?<=[ -])|(?=[ -])")).otherwise(F.array(rest))
    words = F.array(*map(F.lit, [DIGITS, VOWELS, CONSONANTS, *OTHERS]))
    alphabets = F.when(F.regexp_like(entity, F.lit(HEXADECIMAL)), F.array(F.lit(DIGITS), F.lit("abcdef"))).otherwise(words)

    def replaced(part: Column) -> Column:
        back = F.when(named, F.regexp_extract(part, r"(?<=\p{L})[aeiouAEIOU]$", 0)).otherwise("")
        moved = F.concat(_cipher(part.substr(F.lit(1), F.length(part) - F.length(back)), alphabets, key), back)
        return F.when(named & F.regexp_like(part, F.lit(f"^(?:{PARTICLES})$")), part).otherwise(moved)

    moved = F.concat(front, F.array_join(F.transform(parts, replaced), ""), F.when(entity.contains("@"), ".example").otherwise(""))
    return F.when(F.regexp_like(entity, F.lit(f"^{KINDS['ip']}$")), _address(entity, key)).otherwise(moved)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, also where ``body`` reads it in a loop."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _candidates(text: Column) -> Column:
    """``value`` and ``private`` of each match of :data:`ENTITY`, in order; null for a null text."""
    found = F.transform(
        F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)),
        lambda e: F.struct(e.alias("value"), (~F.regexp_like(e, F.lit(LONE))).alias("private")),
    )

    def marked(values: Column) -> Column:
        names = F.filter(values, lambda e: e["private"] & F.regexp_like(e["value"], F.lit(NAME)))
        parts = F.flatten(F.transform(names, lambda e: F.split(F.regexp_replace(e["value"], TITLE, ""), "[ -]")))
        whole = F.filter(parts, lambda p: F.regexp_like(p, F.lit(r"^\p{Lu}.*\p{L}$")))  # no initials or particles
        known_part = lambda known, e: e["private"] | F.arrays_overlap(known, F.split(F.lower(e["value"]), "-"))
        mentions = lambda known: F.transform(values, lambda e: F.struct(e["value"].alias("value"), known_part(known, e).alias("private")))
        return F.when(F.size(names) == 0, values).otherwise(_let(F.array_distinct(F.transform(whole, F.lower)), mentions))

    return _let(found, marked)


def find_entities(text: Column) -> Column:
    """All personal data in a text, in order; null for a null text."""
    return F.transform(F.filter(_candidates(text), lambda c: c["private"]), lambda c: c["value"])


def replace_personal_data(documents: DataFrame, key: str, count: str | None = None, pairs: str | None = None) -> DataFrame:
    """``documents`` with surrogates for the personal data in ``text``; all else is kept as it is.

    ``count`` names a column to add, with the number of values replaced (0 for a
    null text), and ``pairs`` one with each ``value`` and its ``surrogate``. They take the place of columns
    with these names. Empty and null texts stay so.
    """
    spare = "_" * max(map(len, documents.columns))  # longer names than any column's
    found, moved = F.col(f"{spare}_found"), F.col(f"{spare}_moved")
    each = lambda e: F.when(e["private"], surrogate(e["value"], key)).otherwise(e["value"])
    # Texts without personal data are searched once and not cut up.
    candidates = _let(_candidates(F.col("text")), lambda v: F.when(F.exists(v, lambda e: e["private"]), v))
    table = documents.withColumn(f"{spare}_found", candidates).withColumn(f"{spare}_moved", F.transform(found, each))
    pieces = F.flatten(F.zip_with(F.split("text", ENTITY), moved, lambda a, b: F.array(a, F.coalesce(b, F.lit("")))))
    text = F.when(found.isNotNull(), F.array_join(pieces, "")).otherwise(F.col("text"))
    columns = {c: text if c == "text" else F.col(c) for c in documents.columns}
    if count:
        columns[count] = F.coalesce(F.array_size(F.filter(found, lambda e: e["private"])), F.lit(0))
    if pairs:
        both = F.zip_with(found, moved, lambda e, m: F.struct(e["value"].alias("value"), m.alias("surrogate"), e["private"].alias("private")))
        columns[pairs] = F.coalesce(F.filter(both, lambda e: e["private"]), F.array())
    return table.select(*[column.alias(name) for name, column in columns.items()])


def shared_surrogates(pairs: DataFrame) -> DataFrame:
    """Surrogates in ``pairs (value, surrogate)`` that stand for more than one value, however written."""
    value = F.lower("value")
    ends = pairs.groupBy(F.lower("surrogate").alias("surrogate")).agg(F.min(value).alias("first"), F.max(value).alias("last"))
    return ends.where("first <> last")


def replace_distinctly(documents: DataFrame, key: str, count: str | None = None, attempts: int = 5) -> DataFrame:
    """:func:`replace_personal_data`, with the whole corpus checked for surrogates that two values share.

    If there are any, all surrogates are drawn again from a key derived from ``key``.
    The result is written down before the check, so that texts are searched once.
    """
    pairs = "_" * (1 + max(map(len, [*documents.columns, count or ""])))
    for attempt in range(attempts):
        done = checkpointed(replace_personal_data(documents, f"{key}/{attempt}" if attempt else key, count, pairs))
        if shared_surrogates(done.select(F.inline(pairs))).isEmpty():
            return done.drop(pairs)
    raise ValueError(f"values still share surrogates after {attempts} keys")
