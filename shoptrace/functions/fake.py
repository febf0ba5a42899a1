"""Column expressions for synthetic shop data: text, numbers and dates drawn
repeatably from a seed and the row key (no per-row Python)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrace.functions.draws import draw_int, hash_bits

# Our own small vocabularies for generated names, places and products.
FIRST_NAMES = ["Ana", "Bruno", "Carla", "Diego", "Elisa", "Fabio", "Gabriela", "Heitor", "Isabel", "Joao",
               "Karina", "Lucas", "Marina", "Nelson", "Olivia", "Paulo", "Renata", "Sergio", "Tatiana", "Vitor"]
LAST_NAMES = ["Almeida", "Barbosa", "Cardoso", "Duarte", "Esteves", "Ferreira", "Gomes", "Henriques", "Lima",
              "Moreira", "Nogueira", "Oliveira", "Pereira", "Queiroz", "Ribeiro", "Santos", "Teixeira", "Vieira"]
STREETS = ["Rua das Flores", "Avenida Central", "Rua do Porto", "Travessa da Serra", "Alameda dos Ipes",
           "Rua Sete de Setembro", "Avenida Atlantica", "Rua da Praia", "Estrada Velha", "Rua Nova"]
CITIES = ["Sao Paulo", "Rio de Janeiro", "Belo Horizonte", "Curitiba", "Porto Alegre", "Salvador", "Recife",
          "Fortaleza", "Manaus", "Belem", "Goiania", "Campinas", "Florianopolis", "Vitoria", "Natal"]
STATES = ["SP", "RJ", "MG", "PR", "RS", "BA", "PE", "CE", "AM", "PA", "GO", "SC", "ES", "RN", "DF"]
COMPANY_WORDS = ["Comercio", "Distribuidora", "Industria", "Atacado", "Varejo", "Importadora", "Servicos"]
CATEGORIES = ["electronics", "books", "toys", "garden", "kitchen", "sports", "beauty", "furniture",
              "fashion", "auto", "health", "music", "pets", "tools", "office"]
WORDS = ["quality", "durable", "compact", "classic", "modern", "premium", "light", "strong", "smart",
         "portable", "elegant", "simple", "practical", "original", "fresh", "solid"]
CARD_BRANDS = ["MASTER_CARD", "VISA", "AMERICAN_EXPRESS"]

ALNUM = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
DIGITS = "0123456789"


def strip_quotes(col: Column) -> Column:
    """Remove every apostrophe."""
    return F.translate(col, "'", "")


def pick(seed: int, tag: str, words: list[str], *keys) -> Column:
    """One entry of a word list, chosen repeatably."""
    arr = F.array(*[F.lit(w) for w in words])
    return F.element_at(arr, draw_int(seed, tag, 1, len(words), *keys).cast("int"))


def _chunked_picks(seed: int, tag: str, n: int, size: int, *keys) -> list[Column]:
    """n indexes in 1..size, four from each 52-bit hash. Scaling 13 bits to the size
    makes all indexes equally likely to within size / 2**13."""
    hashes = [hash_bits(seed, f"{tag}#{g}", *keys) for g in range((n + 3) // 4)]
    return [
        (F.shiftright(F.shiftright(hashes[i // 4], i % 4 * 13).bitwiseAND(F.lit(8191)) * size, 13) + 1).cast("int")
        for i in range(n)
    ]


def random_string(seed: int, tag: str, n: int, alphabet: str, *keys) -> Column:
    """n characters of an alphabet."""
    chars = F.array(*[F.lit(c) for c in alphabet])
    return F.concat(*[F.element_at(chars, i) for i in _chunked_picks(seed, tag, n, len(alphabet), *keys)])


def random_digits(seed: int, tag: str, n: int, *keys) -> Column:
    return random_string(seed, tag, n, DIGITS, *keys)


def random_int(seed: int, tag: str, m: int, *keys) -> Column:
    """An integer with m + 1 digits: in [10^m, 10^(m+1))."""
    return draw_int(seed, tag, 10 ** m, 10 ** (m + 1) - 1, *keys)


def _digits(seed: int, tag: str, n: int, *keys) -> list[Column]:
    """n random decimal digits as integer columns (unrolled, so they stay in codegen)."""
    return [i - 1 for i in _chunked_picks(seed, tag, n, 10, *keys)]


def _text(digits: list[Column]) -> Column:
    return F.concat(*[d.cast("string") for d in digits])


def _mod11(digits: list[Column], weights: list[int]) -> Column:
    """Brazilian tax-id check digit for the given weights."""
    total = sum((d * w for d, w in zip(digits, weights)), F.lit(0))
    r = F.pmod(total, F.lit(11))
    return F.when(r < 2, F.lit(0)).otherwise(F.lit(11) - r)


def luhn_digit(digits: list[Column]) -> Column:
    """Luhn check digit of a digit list (rightmost payload digit is doubled)."""
    total = F.lit(0)
    for pos, d in enumerate(reversed(digits)):
        if pos % 2 == 0:
            total = total + F.when(d * 2 > 9, d * 2 - 9).otherwise(d * 2)
        else:
            total = total + d
    return F.pmod(F.lit(10) - F.pmod(total, F.lit(10)), F.lit(10))


def cpf(seed: int, *keys) -> Column:
    """An 11-digit CPF with valid check digits."""
    base = _digits(seed, "cpf", 9, *keys)
    d1 = _mod11(base, list(range(10, 1, -1)))
    d2 = _mod11(base + [d1], list(range(11, 1, -1)))
    return _text(base + [d1, d2])


def cnpj(seed: int, *keys) -> Column:
    """A 14-digit CNPJ (branch 0001) with valid check digits."""
    base = _digits(seed, "cnpj", 8, *keys) + [F.lit(0), F.lit(0), F.lit(0), F.lit(1)]
    w1 = [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
    d1 = _mod11(base, w1)
    d2 = _mod11(base + [d1], [6] + w1)
    return _text(base + [d1, d2])


def card_number(seed: int, *keys) -> Column:
    """A 16-digit card number passing the Luhn check."""
    payload = [F.lit(4)] + _digits(seed, "card", 14, *keys)
    return _text(payload + [luhn_digit(payload)])


def person_name(seed: int, tag: str, *keys) -> tuple[Column, Column]:
    return pick(seed, tag + "_first", FIRST_NAMES, *keys), pick(seed, tag + "_last", LAST_NAMES, *keys)


def phone(seed: int, tag: str, *keys) -> Column:
    return F.concat(F.lit("("), random_digits(seed, tag + "_ddd", 2, *keys), F.lit(") "),
                    random_digits(seed, tag, 9, *keys))


def zip_code(seed: int, *keys) -> Column:
    return random_digits(seed, "zip", 8, *keys)


def address(seed: int, *keys) -> Column:
    return F.concat_ws(", ", pick(seed, "street", STREETS, *keys), draw_int(seed, "house", 1, 9999, *keys).cast("string"))


def sentence(seed: int, tag: str, n_words: int, *keys) -> Column:
    words = F.array(*[F.lit(w) for w in WORDS])
    return F.concat_ws(" ", *[F.element_at(words, i) for i in _chunked_picks(seed, tag, n_words, len(WORDS), *keys)])


def birth_date(seed: int, as_of: str, *keys) -> Column:
    """A birth date 18 to 80 years before ``as_of``."""
    return F.date_sub(F.to_date(F.lit(as_of)), draw_int(seed, "birth", 18 * 365, 80 * 365, *keys).cast("int"))


def card_expiration(seed: int, as_of: str, *keys) -> Column:
    """``MMyy`` of a date up to 25 days after ``as_of``."""
    d = F.date_add(F.to_date(F.lit(as_of)), draw_int(seed, "expiry", 0, 25, *keys).cast("int"))
    return F.date_format(d, "MMyy")

