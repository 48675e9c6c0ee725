from codeweft.functions import paths
from tests.support import to_sorted_rows


def test_extracts_path_components_and_builds_derived_paths(spark):
    expected = [
        ("lib/.hidden", "lib", ".hidden", "lib/_x.hidden", "link/_link.txt"),
        (
            "lib/v1.2/Notes",
            "lib/v1.2",
            "Notes",
            "lib/v1.2/Notes_x",
            "v1.2/link/notes_link.txt",
        ),
        ("lib/É/Ü.a.csv", "lib/É", "Ü.a.csv", "lib/É/Ü.a_x.csv", "É/link/ü.a_link.txt"),
        ("loose.txt", "", "loose.txt", "loose_x.txt", "link/loose_link.txt"),
    ]
    result_df = spark.createDataFrame([row[:1] for row in expected], ["path"]).select(
        "path",
        paths.folder_of("path").alias("folder"),
        paths.get_file_name("path").alias("name"),
        paths.add_stem_suffix("path", "_x").alias("suffixed"),
        paths.link_file_path("path").alias("link"),
    )
    assert to_sorted_rows(result_df) == expected


def test_hidden_folder_check_ignores_file_names(spark):
    expected = {
        "a/_b.txt": False,
        "a/b_c/d": False,
        "a/_b/c": True,
        "a/b/.c/d": True,
        "_a/b": True,
    }
    df = spark.createDataFrame(zip(expected), ["path"])
    assert (
        dict(
            to_sorted_rows(df.withColumn("hidden", paths.is_in_hidden_folder(df.path)))
        )
        == expected
    )
