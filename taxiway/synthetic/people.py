"""Generate synthetic passengers and staff."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    char,
    col,
    concat,
    concat_ws,
    date_diff,
    date_sub,
    lit,
    nullif,
    pmod,
    substring,
    when,
)

from taxiway import labels
from taxiway.functions.columns import map_value
from taxiway.functions.numbers import to_wide_decimal, integer_divide, zero_pad
from taxiway.synthetic.draws import Draws, SamplingPool, Season

# Fee categories as (id, name, fee in soles, percentage of passengers).
CATEGORIES = (
    (1, "Nacional", "12.50", 60),
    (2, "Internacional", "38.45", 35),
    (3, "Transito", "18.00", 5),
)

# Percentage of passengers with each document type, and the ground staff work areas.
DOCUMENT_TYPE_WEIGHTS = {
    labels.NATIONAL_ID: 70,
    labels.PASSPORT: 25,
    labels.RESIDENCE_CARD: 5,
}
GROUND_AREAS = ("Rampa", "Equipajes", "Seguridad", "Mantenimiento", "Plataforma")

PASSENGER_AGE_RANGE = (18, 85)
STAFF_AGE_RANGE = (22, 60)
CREW_PERCENT = 60

# Coprime with 10, so multiplying by it modulo 10**width is a permutation for any width.
_PERMUTATION_MULTIPLIER = 7_654_321


def generate_persons(ids_df: DataFrame, config: Season) -> DataFrame:
    """Generate a person record for each id in the single-column DataFrame ``ids_df``."""
    draws = config.draws("persona", "id_persona")
    return ids_df.toDF("id_persona").withColumns(
        _random_identity_columns(draws, config, PASSENGER_AGE_RANGE)
    )


def generate_passengers(ids_df: DataFrame, config: Season) -> DataFrame:
    """Generate a unique identity document and a fee category for each person id."""
    draws = config.draws("pasajero", "id_persona")
    letters = (char(draws.integer(f"letter{n}", ord("A"), ord("Z"))) for n in range(2))
    document_numbers = {
        labels.NATIONAL_ID: _unique_digits("id_persona", 8),
        labels.PASSPORT: concat(*letters, _unique_digits("id_persona", 7)),
        labels.RESIDENCE_CARD: _unique_digits("id_persona", 12),
    }
    category_weights = {category_id: weight for category_id, _, _, weight in CATEGORIES}
    return (
        ids_df.toDF("id_persona")
        .withColumn("tipo_documento", draws.weighted("document", DOCUMENT_TYPE_WEIGHTS))
        .withColumn("numero_documento", map_value("tipo_documento", document_numbers))
        .withColumn(
            "id_categoria", draws.weighted("category", category_weights).cast("bigint")
        )
    )


def generate_staff(ids_df: DataFrame, config: Season) -> DataFrame:
    """Generate an employee per id. The lowest ids are licensed crew; the rest get a work area."""
    pool = SamplingPool(ids_df.toDF("id"), "id")
    draws = config.draws("empleado", "id")
    is_crew = col("slot") < pool.size * CREW_PERCENT // 100
    return pool.rows.withColumns(
        {
            **_random_identity_columns(draws, config, STAFF_AGE_RANGE),
            "num_licencia": when(
                is_crew, concat(lit("DGAC-"), _unique_digits("id", 6))
            ),
            "area_operativa": when(~is_crew, draws.choice("area", GROUND_AREAS)),
        }
    ).drop("slot")


def _random_identity_columns(
    draws: Draws, config: Season, age_range: tuple[int, int]
) -> dict[str, Column]:
    max_birth_date, min_birth_date = (
        add_months(lit(config.first_day), -12 * age) for age in age_range
    )
    offset_days = draws.integer(
        "age", 0, date_diff(max_birth_date, min_birth_date)
    ).cast("int")
    return {
        "nombre": _random_word(draws, "given name", 3),
        "apellido": _random_word(draws, "family name", 4),
        "fecha_nacimiento": date_sub(max_birth_date, offset_days),
    }


def _random_word(draws: Draws, tag: str, syllable_count: int) -> Column:
    """Generate a pronounceable, capitalized word of alternating consonants and vowels."""
    letters = (
        substring(
            lit(alphabet), draws.integer(f"{tag}/{i}", 1, len(alphabet)).cast("int"), 1
        )
        for i, alphabet in enumerate(["bcdfglmnprstvz", "aeiou"] * syllable_count)
    )
    first, *rest = letters
    return concat(char(F.ascii(first) - ord("a") + ord("A")), *rest)


def _unique_digits(key_col: str, width: int) -> Column:
    """Map each key to a unique, random-looking digit string, exceeding ``width`` only on overflow."""
    modulus = 10**width
    remainder = pmod(key_col, lit(modulus))
    overflow = nullif(
        integer_divide(to_wide_decimal(key_col) - remainder, modulus), lit(0)
    )
    return concat_ws(
        "",
        overflow.cast("string"),
        zero_pad(remainder * _PERMUTATION_MULTIPLIER % modulus, width),
    )
