"""Sample input files, small enough to verify results by hand. All people are fictional."""

from pathlib import Path

FILES = {
    "contacts.csv": """Place_ID,First_Name,Last_Name,Emails,Phone,URL,Title,Department,Created_At
1,Bob,Ray," Bob.Ray@Alder.example ",555-0101,a.example/b,Finance Director,Finance,2024-03-05 10:00:00 (UTC)
1,Bob,Ray,Bob.Ray@Alder.example,555-0101,a.example/b,Finance Director,Finance,2024-03-05 10:00:00
2,Ann,Lee,ann@birch.example,,,"Clerk, Finances",,not a date
3,Bobbie,Fox,bobbie@cedar.example,,,N/A,,
9,Cy,Orr,cy@gone.example,,,Finance Officer,,2024-03-06 09:00:00
,Di,Poe,,,,Mayor,,2024-03-07 09:00:00
""",
    "places.csv": """place_id,display_name,pop_estimate_2022,lat,long,url
1,Alder City,25000,40.5,-74.25,a.example
1, Alder City ,25000,40.5,-74.25,a.example
2,Birch Town,10000,35.0,-80.0,b.example
3,Cedar Village,,,,
4,Dogwood County,90000,30.0,-97.5,d.example
""",
    "techstacks.csv": """place_id,name,type
1,WordPress,CMS
1,Accela,permitting
1,Accela,permitting
1,Accela,payment
2,,CMS
2,Drupal,CMS
""",
    "customerA_mapping.csv": "sfdc_id,place_id\n00AAAAAAAAA1,1\n00AAAAAAAAA2,1\n00AAAAAAAAA4,4\n",
    "customerB_mapping.csv": "hubspot_id,place_id\nhs000002,2\n",
}


def write_input_files(output_dir: Path, overrides: dict[str, str] | None = None) -> str:
    """Write the sample files to a directory, applying any content overrides by file name, and return its path."""
    output_dir.mkdir(exist_ok=True)
    for file_name, content in (FILES | (overrides or {})).items():
        (output_dir / file_name).write_text(content)
    return str(output_dir)
