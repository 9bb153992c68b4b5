"""End-to-end CLI tests, from synthetic CSV input to report output."""

import csv
import json

import pytest

from fieldgrant.catalog import JOBS
from fieldgrant.cli import main
from fieldgrant.sources.lookups import read_crop_catalogue
from tests.tables import collect_sorted_rows


def test_every_job_is_listed(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    assert all(f"  {name} " in listing for name in JOBS)


def test_pipeline_runs_from_csv_through_star_schema_to_report(
    make_data, tmp_path, warehouse_dir
):
    csv_path = tmp_path / "seeds.csv"
    csv_path.write_text(
        "CEDULA,CULTIVO 1,FECHA DE ENTREGA,PRECIO UNITARIO\n"
        "0912345675,arroz,2024-03-01,10.50\n"
        "0912345675,ARROZ,3/2/2024,20\n"
        "0912345675,ARROZ,never,99\n"
    )
    lookup_dir = make_data(catalogo_cultivos=[{"codigo": "ARROZ"}])
    output_dir = tmp_path / "results"
    main(["receive", "SEMILLAS", str(csv_path), "--warehouse", warehouse_dir])
    main(
        ["run", "full_etl_run", "seed_star_load", "top_recipients", "--set", "top=1"]
        + [
            "--data",
            lookup_dir,
            "--warehouse",
            warehouse_dir,
            "--output",
            str(output_dir),
            "--format",
            "csv",
        ]
    )

    def read_job_output(job: str) -> list[dict]:
        paths = (output_dir / job).glob("*.csv")
        return [
            row
            for path in paths
            for row in csv.DictReader(path.read_text().splitlines())
        ]

    assert sorted(
        row["fecha_beneficio"] for row in read_job_output("seed_star_load")
    ) == [
        "2024-03-01",
        "2024-03-02",
    ]
    assert {
        (row["cedula"], row["amount"]) for row in read_job_output("top_recipients")
    } == {("0912345675", "30.50")}


def test_salvaged_records_are_loaded_to_staging(spark, tmp_path, warehouse_dir):
    csv_path = tmp_path / "plants.csv"
    csv_path.write_bytes(
        b'CEDULA,OBSERVACION\nA,"never closed\nB,"two\nlines"\nC,lone\rreturn\n'
    )
    main(
        [
            "receive",
            "PLANTAS",
            str(csv_path),
            "--framing",
            "salvage",
            "--warehouse",
            warehouse_dir,
        ]
    )
    staged_df = JOBS["plant_sheet_to_staging"](spark, warehouse_dir, warehouse_dir)
    assert collect_sorted_rows(staged_df, "cedula", "observacion") == [
        ("B", "two\nlines"),
        ("C", "lone\rreturn"),
    ]


def test_later_catalogue_files_only_fill_missing_values(spark, tmp_path, warehouse_dir):
    official = {"ARROZ": {"nombre_cultivo": "Arroz", "duracion_ciclo_dias": None}}
    local = {
        "ARROZ": {"nombre_cultivo": "Other", "duracion_ciclo_dias": 120},
        "MAÍZ": {},
    }
    paths = [tmp_path / "official.json", tmp_path / "local.json"]
    for path, crops in zip(paths, (official, local), strict=True):
        path.write_text(json.dumps(crops, indent=2))
    main(["catalogue", *map(str, paths), "--warehouse", warehouse_dir])
    main(["compact", "catalogo_cultivos", "--warehouse", warehouse_dir])
    catalogue_df = read_crop_catalogue(spark, warehouse_dir)
    merged_rows = collect_sorted_rows(
        catalogue_df, "codigo_cultivo", "nombre_cultivo", "duracion_ciclo_dias"
    )
    assert merged_rows == [("ARROZ", "Arroz", 120), ("MAÍZ", None, None)]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["program_totals"], "give --data"),
        (["program_totals", "--data", "x", "--set", "top=3"], "has an option top"),
        (
            ["seed_csv_to_staging", "--data", "x", "--set", "append=maybe"],
            "neither true nor false",
        ),
        (
            ["subsidy_scenarios", "--data", "x", "--set", "scenarios=a"],
            "only be given from Python",
        ),
    ],
)
def test_rejects_invalid_arguments_before_running_jobs(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(["run", *arguments])
    assert complaint in capsys.readouterr().err
