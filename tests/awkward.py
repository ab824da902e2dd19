"""Generate a full set of source tables from edge-case values. All data is synthetic,
and the garbled names and malformed lines are intentional."""

import math
import random
from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path

from hustings.plans.datasets.from_curated import REQUIRED_COLUMNS
from hustings.plans.elections.candidates import BLOC_SHARE_COLUMNS, BLOCS
from hustings.plans.indicators.population import DETAILED_HEADERS
from hustings.sources.schemas import LABEL, MODEL_FEATURES
from tests.tables import (
    CANDIDATE_PARTIES,
    N_BLOCKS,
    get_block_column_name,
    make_crime_file_rows,
    make_election_result_row,
    make_census_sheet_rows,
    write_tables,
)

DEPARTMENTS = ["59", "59", " 59\t", "1", "01", "2A", "971", None]
COMMUNES = ["1", "001", "00001", "2", "\xa0002", "3", "12345", "", None]
AREAS = [
    "59001",
    " 59001\n",
    "59002",
    "1001",
    "01002",
    "2A003",
    "971345",
    "59",
    "59777",
    None,
]
NAMES = [
    *("ÉTOILE", "E\N{COMBINING ACUTE ACCENT}TOILE", " étoile\xa0", "Ã‰TOILE"),
    *("MARAIS", "Marais", "ROCHE", "BRUME", "CŒUR", "INCONNU", "", None, None),
]
COUNTS = [0, 0, 1, 1, 3, 8, 8, 40, 1000, None]
AMOUNTS = [0.0, 1.0, 2.5, 8.0, 8.0, 125.0, 4000.0, math.nan, None]
POPULATIONS = [
    *("461", "461.0", "12.7", " 7\t", "1 234", "4\xa0203", "1e3", "0"),
    *("x", "inf", "", None),
]
OFFENCES = ["Vols", "VOLS", 'Dépôts; "sauvages"', "Année", "annee", "?", None]
ELECTION_EVENING = datetime(2022, 4, 10, 20, tzinfo=UTC)
TIMESTAMPS = [
    None,
    *(ELECTION_EVENING + timedelta(seconds=delay) for delay in (0, 899, 900, 86_400)),
]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Write all source tables to ``data_dir``."""
    rng = random.Random(seed)
    updates = [
        _make_result_row(rng, 2022) | {"update_id": update_id}
        for update_id in range(60)
    ]
    return write_tables(
        data_dir,
        votes_2012=[_make_result_row(rng, 2012) for _ in range(25)],
        votes_2017=[_make_result_row(rng, 2017) for _ in range(35)],
        votes_2022=_with_duplicates(
            rng, [_make_result_row(rng, 2022) for _ in range(50)]
        ),
        votes_2022_updates=_with_duplicates(rng, updates),
        candidate_parties=[{"nom": "Roche ", "parti": "AUBE"}, *CANDIDATE_PARTIES],
        population_sheets=_with_duplicates(rng, _make_census_rows(rng), share=0),
        employment_obs=_with_duplicates(
            rng, [_make_employment_row(rng) for _ in range(250)]
        ),
        crime_obs=_with_duplicates(rng, [_make_crime_row(rng) for _ in range(400)]),
        crime_lines=_with_duplicates(rng, _make_delivery_lines(rng), share=0),
        labelled_communes=_with_duplicates(
            rng, [_make_labelled_row(rng) for _ in range(120)]
        ),
        curated_lines=_make_curated_lines(rng),
    )


def write_learnable_communes(data_dir: Path, seed: int = 7) -> str:
    """Write communes labelled with the bloc that has the highest vote share, plus edge cases.

    Includes a constant feature, an all-null feature, missing values, duplicates, unlabelled rows,
    many identical empty communes, a very large outlier, and a test label unseen in training.
    """
    rng = random.Random(seed)
    rows = []
    for year, commune_id in product((2017, 2022), range(560)):
        shares = {bloc: rng.uniform(5, 30) for bloc in BLOCS}
        shares[rng.choices(BLOCS, weights=[3, 1, 4, 3])[0]] += 25
        size = int(rng.lognormvariate(7, 1))
        features = {
            **{BLOC_SHARE_COLUMNS[bloc]: share for bloc, share in shares.items()},
            **dict.fromkeys(["inscrits", "abstentions", "votants", "exprimes"], size),
            "population_mun": 1.4 * size,
            "pct_cand1": max(shares.values()),
            "pct_cand5": 0.5,
            "taux_chomage": rng.choice(
                [rng.uniform(5, 20), rng.uniform(5, 20), math.nan, None]
            ),
        }
        winner = max(shares, key=shares.get) if commune_id % 50 else None
        rows.append(
            {"annee": year, "code_geo": str(commune_id), LABEL: winner, **features}
        )
    empty_commune = {
        LABEL: "CENTRE",
        "inscrits": 0,
        **dict.fromkeys(BLOC_SHARE_COLUMNS.values(), 0.0),
    }
    rows += [
        {"annee": 2017 + 5 * (n % 2), "code_geo": f"empty {n}", **empty_commune}
        for n in range(60)
    ]
    rows += [rows[1] | {"code_geo": None, "inscrits": 10**7}]
    rows += [rows[601] | {"code_geo": "new", LABEL: "autre"}]
    return write_tables(
        data_dir, labelled_communes=_with_duplicates(rng, rows, share=0.05)
    )


def _with_duplicates(
    rng: random.Random, rows: list[dict], share: float = 0.2
) -> list[dict]:
    rows = rows + rng.sample(rows, int(share * len(rows)))
    return rng.sample(rows, len(rows))


def _make_result_row(rng: random.Random, year: int) -> dict:
    n_candidates = rng.choice([0, 1, 3, N_BLOCKS[year], N_BLOCKS[year]])
    count_columns = [
        "inscrits",
        "abstentions",
        "votants",
        "blancs",
        "nuls",
        "blancs_et_nuls",
        "exprimes",
    ]
    return make_election_result_row(
        year,
        [(rng.choice(NAMES), rng.choice(COUNTS)) for _ in range(n_candidates)],
        code_departement=rng.choice(DEPARTMENTS),
        code_commune=rng.choice(COMMUNES),
        libelle_commune=rng.choice(
            ["Bourg", "BOURG", 'Val "haut"; bas, loin', "", None]
        ),
        code_circonscription=rng.choice(["01", "01", "1", "02", None]),
        code_bureau=rng.choice(["0001", "0002", "1", None]),
        saisi_le=rng.choice(TIMESTAMPS),
        pct_abs_ins=rng.choice([12.5, 250.0, None]),
        **{name: rng.choice(COUNTS) for name in rng.sample(count_columns, 2)},
        **{
            get_block_column_name(
                year, rng.randint(1, 4), rng.choice(["prenom", "sexe"])
            ): None
        },
        **{get_block_column_name(year, N_BLOCKS[year] + 1, "sexe"): "stray"},
    )


def _make_census_rows(rng: random.Random) -> list[dict]:
    def make_cell(header: str | None) -> str | None:
        header_lower = (header or "").lower()
        if "population" in header_lower:
            return rng.choice(POPULATIONS)
        if "nom" in header_lower:
            return rng.choice(["Bourg", " Val ", "Pré", None])
        return rng.choice(DEPARTMENTS if "département" in header_lower else COMMUNES)

    def make_sheet(
        year: int, department: str, header_line: int, headers: list
    ) -> list[dict]:
        headers = rng.sample(headers, len(headers))
        preamble = [
            rng.choice([[], ["Titre"], [None, "code région"]])
            for _ in range(header_line)
        ]
        widths = [0, 3, 99, 99, 99]
        body = [
            [make_cell(header) for header in headers][: rng.choice(widths)]
            for _ in range(16)
        ]
        return make_census_sheet_rows(year, department, [*preamble, headers, *body])

    detailed_headers = list(DETAILED_HEADERS.values())
    multiline_headers = [
        " " + header.replace(" ", "\r\n", 1) for header in detailed_headers
    ]
    compact_headers = [
        "CODE de la\nCommune",
        "Nom commune",
        " Population\xa0municipale",
        "Pop. TOTALE",
    ]
    return [
        *make_sheet(2011, "59", 2, [*detailed_headers, None, "Population totale"]),
        *make_sheet(2011, "01", 8, multiline_headers),
        *make_sheet(2011, "2A", 3, multiline_headers),
        *make_sheet(2016, "59", 11, detailed_headers),
        *make_sheet(2016, "01", 0, detailed_headers[1:-1]),
        *make_sheet(2016, "2A", 5, detailed_headers[2:]),
        *make_census_sheet_rows(2016, "971", [["Titre"], []]),
        *make_census_sheet_rows(2016, "972", [[]] * 10),
        *make_sheet(2021, "59", 7, [*compact_headers, None]),
        *make_sheet(2021, "01", 7, compact_headers),
        *make_sheet(2021, "2A", 7, compact_headers[:-1]),
        *make_census_sheet_rows(2021, "971", [["Titre"]]),
    ]


def _make_employment_row(rng: random.Random) -> dict:
    return {
        "geo": rng.choice(AREAS),
        "geo_object": rng.choice(["COM"] * 9 + ["BV", "", None]),
        "pcs": rng.choice(["_T"] * 9 + ['a;"b"\r\nc', None]),
        "age": rng.choice(["Y15T64"] * 4 + ["Y15T24", None]),
        "empsta_enq": rng.choice(["2", "2", "1T2", "1T2", "1", None]),
        "time_period": rng.choice([2016, 2016, 2022, 2022, 2011, None]),
        "obs_value": rng.choice(AMOUNTS),
    }


def _make_crime_row(rng: random.Random) -> dict:
    return {
        "codgeo_2025": rng.choice(AREAS),
        "annee": rng.choice([2016, 2016, 2022, 2022, 2019, None]),
        "indicateur": rng.choice(OFFENCES),
        "unite_de_compte": rng.choice(["Plainte", "plainte ", None]),
        "nombre": rng.choice(AMOUNTS),
        "taux_pour_mille": rng.choice(["1,5", None]),
        "est_diffuse": rng.choice(
            ["diff", "diff", "diff", "DIFF", "diff ", "ndiff", None]
        ),
        "insee_pop": rng.choice(AMOUNTS),
    }


def _make_delivery_lines(rng: random.Random) -> list[dict]:
    values_by_column = {
        "annee": ["2022", "2022", '"2023"', "2023", "2023", "NA", "20233", " 2022"],
        "indicateur": [
            '"Dépôts; ""x"""',
            "Vols",
            '"NA"',
            '""',
            '"ouvert',
            'a"b',
            "é" * 9000,
        ],
        "nombre": ["3", "-1.5", "0", "12", "", "NA", "1.", "n.c."],
        "est_diffuse": ['"diff"', "DIFF", "diff", '"ndiff"', ""],
        "insee_pop": ["100", "250", "250", "0", "NA", "1e3"],
    }

    def make_file_rows(file_name: str, headers: list[str]) -> list[dict]:
        codes = ['"59001"', "1001", '" 2A003 "', "NA"]
        rows = [
            [rng.choice(values_by_column.get(header, codes)) for header in headers]
            for _ in range(60)
        ]
        lines = [";".join(row) + rng.choice([""] * 9 + [";"]) for row in rows]
        return make_crime_file_rows(
            file_name, [";".join(f'"{header}"' for header in headers), *lines, ""]
        )

    return [
        *make_file_rows("whole.csv", ["CODGEO_2025", *values_by_column]),
        *make_file_rows(
            "twice.csv", ["annee", "nombre", "x_Cod_Geo", "nombre", "codgeo"]
        ),
        *make_file_rows("no_code.csv", ["annee", "zone"]),
        *make_file_rows("only_code.csv", ["codgeo"]),
        *make_file_rows("no_header.csv", ["codgeo", "annee"])[1:],
        *make_crime_file_rows("broken_header.csv", ['"codgeo;annee', "59001;2022"]),
        *make_crime_file_rows("header_only.csv", ["codgeo;annee"]),
    ]


def _make_labelled_row(rng: random.Random) -> dict:
    year = rng.choice([2017, 2017, 2017, 2022, 2022, 2012])
    features = {
        name: rng.choice(COUNTS if data_type == "bigint" else AMOUNTS)
        for name, data_type in MODEL_FEATURES.items()
    }
    if year == 2017:
        features |= {"pct_cand5": rng.choice([0.5, None]), "taux_delinquance": None}
    unseen_labels = ["autre"] if year == 2022 else []
    return features | {
        "code_geo": rng.choice([None, *map(str, range(70))]),
        "libelle_commune": rng.choice(["Bourg", "Val", "", None]),
        "annee": year,
        "bloc_vainqueur": rng.choice(
            ["CENTRE", "DROITE", "DROITE", "GAUCHE", None, *unseen_labels]
        ),
    }


def _make_curated_lines(rng: random.Random) -> list[dict]:
    """Generate lines for two CSV files per curated table, each with a random column order."""
    values_by_column = {
        "code_departement": DEPARTMENTS,
        "code_commune": [*COMMUNES, "59001", "1002"],
        "code_geo": [area and area.replace("\n", " ") for area in AREAS],
        "code_circonscription": ["1", "01", None],
        "libelle_commune": ['Val, "haut"', "Bourg", None],
        "nom": NAMES,
        "annee": ["2016", "2022", "2022.0", "2011", None],
    }
    rows = []
    for (table, required_columns), file_index in product(
        REQUIRED_COLUMNS.items(), range(2)
    ):
        columns = rng.sample(
            [*required_columns, "remarque"], len(required_columns) + 1 - file_index
        )
        lines = [",".join(columns)]
        for _ in range(40):
            cells = (
                rng.choice(values_by_column.get(name, POPULATIONS)) for name in columns
            )
            quoted = (
                '"' + cell.replace('"', '""') + '"' if cell else "NA" for cell in cells
            )
            lines.append(",".join(quoted) + rng.choice([""] * 10 + [",", '"']))
        file_metadata = {"dossier": table, "fichier": f"{table}_{file_index}.csv"}
        rows += [
            file_metadata | {"ligne": i, "texte": line}
            for i, line in enumerate([*lines, ""])
        ]
    return rows
