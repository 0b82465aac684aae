"""A synthetic batch of 22 source records, small enough to trace through every layer by hand."""

from __future__ import annotations

from pathlib import Path

from wardlake.schemas import SOURCES

RECORDS = {
    "patients": [
        "P1,Ada,Lee,F,1980-02-29,2020-01-01,Acme,N1,555,ada@mail.example,1 Elm Way",
        "P1,Ada,Lee,F,1980-02-29,2020-01-01,Acme,N1,555,ada@mail.example,1 Elm Way",
        'P2,,Kim,M,see chart,2020-01-02,"  Beta  ",N2,556,kim@mail.example,2 Elm Way',
        "P3,Sam,Roy,,1990-7,2020-01-03,Acme,N3,557,sam@mail.example,3 Elm Way",
    ],
    "doctors": [
        "DR1,Ira,Fox,Cardiology,North,5,ira@wards.example",
        "DR2,Max,Orr,Oncology,,9,max@wards.example",
    ],
    "appointments": [
        f"{prefix},540,30,2023-12-01 09:00:00,A0,Review"
        for prefix in [
            "A1,P1,DR1,2024-01-01,Completed",
            'A2,P1,DR1,2024-01-01," COMPLETED "',
            "A3,P2,DR2,2024-01-02,Cancelled",
            'A3,P2,DR2,2024-01-02,"Cancelled "',
            "A4,,DR1,2024-01-02,Completed",
            "A4,,DR1,2024-01-02,Completed",
            'A5,"  ",DR1,2024-01-03,Scheduled',
            "A6,P1,DR9,2024-01-03,Scheduled",
        ]
    ],
    "treatments": [
        "T1,A1,P1,DR1,MRI,100.00,2024-01-01,head",
        "T2,A1,P1,DR1,MRI,,2024-01-01,neck",
        "T3,A3,P2,DR2,ECG,40.00,2024-01-02,at rest",
        "T4,A4,P3,DR1,ECG,60.00,2024-01-02,at rest",
    ],
    "billing": [
        "B1,P1,A1,T1,2024-01-05,70.00,Card,Paid",
        "B2,P1,A1,T1,2024-01-05,30.00,Card,Failed",
        "B3,P2,A3,T3,2024-01-06,40.00,Cash,",
        "B4,P3,A4,T4,2024-01-05,60.00,Card,Paid",
    ],
}


def write_source_files(output_dir: Path, **overrides: list[str]) -> str:
    """Write the five source CSV files, applying any per-source record overrides, and return the directory path."""
    output_dir.mkdir(exist_ok=True)
    for source in SOURCES:
        lines = [",".join(source.schema.names), *(RECORDS | overrides)[source.name]]
        (output_dir / source.file_name).write_text("\n".join(lines) + "\n")
    return str(output_dir)
