"""Test helpers for building small source tables and reading job outputs."""

import json
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from hustings.sources import schemas

N_BLOCKS = {2012: 10, 2017: 11, 2022: 12}

# Fictional candidates and parties.
CANDIDATE_PARTIES = [
    {"nom": "ÉTOILE", "parti": "AUBE"},
    {"nom": "MARAIS", "parti": "MIDI"},
    {"nom": "ROCHE", "parti": "SOIR"},
    {"nom": "BRUME", "parti": "NUIT"},
]
PARTY_BLOCS = [
    {"parti": "AUBE", "bloc": "GAUCHE"},
    {"parti": "MIDI", "bloc": "CENTRE"},
    {"parti": "SOIR", "bloc": "DROITE"},
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def get_block_column_name(year: int, block_number: int, field: str) -> str:
    """Return the source column name for a field in a candidate block."""
    fields = list(schemas.RESULT_SHEETS[year].block)
    if year != 2022:
        return f"{field}_{block_number}"
    return (
        field
        if block_number == 1
        else f"unnamed_{14 + 7 * block_number + fields.index(field)}"
    )


def _build_sheet_schema(year: int, id_columns: schemas.Schema) -> dict[str, str]:
    """Build a result sheet schema, with two trailing columns from an incomplete block."""
    layout = schemas.RESULT_SHEETS[year]
    block_columns = [
        (get_block_column_name(year, block_number, field), dtype)
        for block_number in range(1, N_BLOCKS[year] + 2)
        for field, dtype in layout.block.items()
    ]
    return {
        **id_columns,
        **layout.fixed,
        **dict(block_columns[: 2 - len(layout.block)]),
    }


SCHEMAS = {
    "votes_2012": _build_sheet_schema(2012, schemas.ROW_ID),
    "votes_2017": _build_sheet_schema(2017, schemas.ROW_ID),
    "votes_2022": _build_sheet_schema(2022, schemas.ROW_ID | schemas.ENTRY_TIME),
    "votes_2022_updates": _build_sheet_schema(
        2022, schemas.UPDATE_ID | schemas.ENTRY_TIME
    ),
    "candidate_parties": schemas.CANDIDATE_PARTIES,
    "party_blocs": schemas.PARTY_BLOCS,
    "population_sheets": schemas.POPULATION_SHEETS,
    "employment_obs": schemas.EMPLOYMENT,
    "crime_obs": schemas.ROW_ID | {"codgeo_2025": "string"} | schemas.CRIME_FIELDS,
    "crime_lines": schemas.CRIME_LINES,
    "curated_lines": schemas.CURATED_LINES,
    "labelled_communes": schemas.LABELLED_COMMUNES,
}


def make_source_table(name: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build a source table with sequential row IDs and nulls for omitted columns."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    rows_with_ids = [{"row_id": row_id, **row} for row_id, row in enumerate(rows, 1)]
    return pa.Table.from_pylist(rows_with_ids, schema)


def write_tables(data_dir: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write the source tables and both party lookup tables to a data directory."""
    data_dir.mkdir(exist_ok=True)
    lookup_tables = {"candidate_parties": CANDIDATE_PARTIES, "party_blocs": PARTY_BLOCS}
    for name, rows in (lookup_tables | tables).items():
        pq.write_table(make_source_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_election_result_row(
    year: int, votes: Sequence[tuple[str | None, int | None]] = (), **overrides: Any
) -> dict[str, Any]:
    """Build a result row for commune 59001 from (name, votes) pairs; kwargs override columns."""
    n_valid = sum(count or 0 for _, count in votes)
    row = {
        "code_departement": "59",
        "libelle_departement": "Plaine",
        "code_circonscription": "01",
        "libelle_circonscription": "Première",
        "code_commune": "001",
        "libelle_commune": "Bourg",
        "code_bureau": "0001",
        "inscrits": 2 * n_valid,
        "abstentions": n_valid,
        "votants": n_valid,
        "exprimes": n_valid,
        **dict.fromkeys(["blancs", "nuls", "blancs_et_nuls"], 0),
    }
    for block_number, (name, count) in enumerate(votes, 1):
        block = {
            "numero_panneau": block_number,
            "sexe": "F",
            "nom": name,
            "prenom": "Ada",
            "voix": count,
        }
        for field in block.keys() & schemas.RESULT_SHEETS[year].block.keys():
            row[get_block_column_name(year, block_number, field)] = block[field]
    return row | overrides


def make_census_sheet_rows(
    year: int, department: str, rows: Iterable[list]
) -> list[dict[str, Any]]:
    """Build the rows of one census sheet."""
    return [
        {
            "annee": year,
            "departement": department,
            "ligne": line_number,
            "cellules": cells,
        }
        for line_number, cells in enumerate(rows)
    ]


def make_crime_file_rows(name: str, lines: Iterable[str]) -> list[dict[str, Any]]:
    """Build one row per line of a raw crime file."""
    return [
        {"fichier": name, "ligne": line_number, "octets": line.encode("latin-1")}
        for line_number, line in enumerate(lines)
    ]


def make_employment_row(
    geo_code: str, status: str, value: float | None, year: int = 2016
) -> dict[str, Any]:
    """Build a commune-level employment row."""
    dimensions = {
        "geo_object": "COM",
        "pcs": "_T",
        "age": "Y15T64",
        "empsta_enq": status,
    }
    return {"geo": geo_code, "time_period": year, "obs_value": value, **dimensions}


def make_crime_row(
    geo_code: str, n_cases: float | None, population: float | None, **overrides: Any
) -> dict:
    """Build a published crime row for 2016; kwargs override columns."""
    row = {
        "codgeo_2025": geo_code,
        "annee": 2016,
        "indicateur": "Vols",
        "est_diffuse": "diff",
    }
    return row | {"nombre": n_cases, "insee_pop": population} | overrides


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    collected = df.select(*(columns or ["*"])).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def report(out_dir: str, name: str) -> dict[str, Any]:
    """Load a JSON report written by a job."""
    return json.loads(
        Path(out_dir, "reports", f"{name}.json").read_text(encoding="utf-8")
    )


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
