"""Schema definitions and validation for the raw sources."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hustings.operators.columns import quoted

Schema = Mapping[str, str]


class SchemaError(ValueError):
    """Raised when a table does not have the columns or types that a job requires."""


def parse_ddl(ddl: str) -> dict[str, str]:
    """Parse a DDL string like ``"row_id bigint, nom string"`` into a name-to-type mapping."""
    return dict(column.split() for column in ddl.split(","))


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark's readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())


@dataclass(frozen=True)
class ResultSheetLayout:
    """The layout of an election's result sheet: fixed columns, then a block per candidate."""

    fixed: Schema
    block: Schema
    by_station: bool = False
    title_lines: int = 0


_DEPARTMENT = parse_ddl("code_departement string, libelle_departement string")
_CONSTITUENCY = parse_ddl("code_circonscription string, libelle_circonscription string")
_COMMUNE = parse_ddl("code_commune string, libelle_commune string")
_STATION = parse_ddl("code_bureau string")
_TURNOUT = parse_ddl(
    "inscrits bigint, abstentions bigint, pct_abs_ins double, votants bigint, pct_vot_ins double"
)
_BLANK_OR_VOID = parse_ddl(
    "blancs_et_nuls bigint, pct_blnuls_ins double, pct_blnuls_vot double"
)
_BLANK = parse_ddl("blancs bigint, pct_blancs_ins double, pct_blancs_vot double")
_VOID = parse_ddl("nuls bigint, pct_nuls_ins double, pct_nuls_vot double")
_VALID = parse_ddl("exprimes bigint, pct_exp_ins double, pct_exp_vot double")
_BALLOT_POSITION = parse_ddl("numero_panneau bigint")
_CANDIDATE = parse_ddl(
    "sexe string, nom string, prenom string, voix bigint, pct_voix_ins double, pct_voix_exp double"
)

RESULT_SHEETS = {
    2012: ResultSheetLayout(
        _DEPARTMENT | _COMMUNE | _TURNOUT | _BLANK_OR_VOID | _VALID, _CANDIDATE
    ),
    2017: ResultSheetLayout(
        _DEPARTMENT | _COMMUNE | _TURNOUT | _BLANK | _VOID | _VALID,
        _BALLOT_POSITION | _CANDIDATE,
        title_lines=3,
    ),
    2022: ResultSheetLayout(
        _DEPARTMENT
        | _CONSTITUENCY
        | _COMMUNE
        | _STATION
        | _TURNOUT
        | _BLANK
        | _VOID
        | _VALID,
        _BALLOT_POSITION | _CANDIDATE,
        by_station=True,
    ),
}

ROW_ID = parse_ddl("row_id bigint")
UPDATE_ID = parse_ddl("update_id bigint")
ENTRY_TIME = parse_ddl("saisi_le timestamp")

# Streaming reads need the station sheet's column names. Only the first candidate block has named
# columns; those of the other eleven blocks are named after their position in the sheet.
_NAMED_COLUMNS = {**RESULT_SHEETS[2022].fixed, **RESULT_SHEETS[2022].block}
_UNNAMED_COLUMNS = {
    f"unnamed_{position}": dtype
    for position, dtype in enumerate(
        [*RESULT_SHEETS[2022].block.values()] * 11, len(_NAMED_COLUMNS)
    )
}
STATION_FEED = ROW_ID | ENTRY_TIME | _NAMED_COLUMNS | _UNNAMED_COLUMNS
RECOUNT_FEED = UPDATE_ID | ENTRY_TIME | _NAMED_COLUMNS | _UNNAMED_COLUMNS

CANDIDATE_PARTIES = ROW_ID | parse_ddl("nom string, parti string")
PARTY_BLOCS = parse_ddl("parti string, bloc string")
POPULATION_SHEETS = ROW_ID | parse_ddl(
    "annee int, departement string, ligne int, cellules array<string>"
)
EMPLOYMENT = ROW_ID | parse_ddl(
    "geo string, geo_object string, pcs string, age string, empsta_enq string, "
    "time_period int, obs_value double"
)
CRIME_FIELDS = parse_ddl(
    "annee int, indicateur string, unite_de_compte string, nombre double, "
    "taux_pour_mille string, est_diffuse string, insee_pop double"
)
CRIME_LINES = ROW_ID | parse_ddl("fichier string, ligne int, octets binary")
CURATED_LINES = ROW_ID | parse_ddl(
    "dossier string, fichier string, ligne int, texte string"
)

# The commune column name varies between crime data releases, but contains one of these substrings.
CRIME_CODE_FRAGMENTS = ("codgeo", "cod_geo")

COMMUNE_IDENTITY = ROW_ID | parse_ddl(
    "code_geo string, libelle_commune string, annee int"
)
MODEL_FEATURES = parse_ddl(
    "inscrits bigint, abstentions bigint, votants bigint, exprimes bigint, pct_abstention double, "
    "pct_cand1 double, pct_cand2 double, pct_cand3 double, pct_cand4 double, pct_cand5 double, "
    "pct_gauche double, pct_centre double, pct_droite double, pct_divers double, "
    "taux_chomage double, population_mun double, taux_delinquance double"
)
LABEL = "bloc_vainqueur"
LABELLED_COMMUNES = COMMUNE_IDENTITY | MODEL_FEATURES | {LABEL: "string"}

# For each declared type, the other input types that are accepted and cast to it.
_COMPATIBLE_TYPES = {
    "int": {"tinyint", "smallint", "bigint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "bigint", "float"},
    "timestamp": {"timestamp_ntz"},
}


def enforce_schema(
    df: DataFrame, schema: Schema, source_name: str, optional: Collection[str] = ()
) -> DataFrame:
    """Validate a DataFrame against a schema and cast its columns to the declared types.

    NaN is converted to null, so missing values have a single representation. Undeclared columns
    are kept with their original types.
    """
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} is missing"
        for name in schema
        if name not in {*actual_types, *optional}
    ]
    select_exprs = []
    for name, actual_type in actual_types.items():
        expected_type = schema.get(name, actual_type)
        if actual_type not in {
            expected_type,
            "void",
            *_COMPATIBLE_TYPES.get(expected_type, ()),
        }:
            errors.append(f"{name} is {actual_type}, not {expected_type}")
        expr = (
            quoted(name)
            if actual_type == expected_type
            else f"CAST({quoted(name)} AS {expected_type})"
        )
        if expected_type == "double":
            expr = f"nanvl({expr}, NULL)"
        select_exprs.append(
            expr if expr == quoted(name) else f"{expr} AS {quoted(name)}"
        )
    if errors:
        raise SchemaError(f"{source_name}: column " + "; column ".join(errors))
    return df.selectExpr(*select_exprs)
