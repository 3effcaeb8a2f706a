"""Utilities for small files, such as reports, on any Hadoop-compatible file system."""

import json
import re
from collections.abc import Mapping, Sequence
from contextlib import closing
from pathlib import PurePosixPath

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*[.-]c(\d+)\.")


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in any session."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def is_safe_to_overwrite(
    spark: SparkSession, path: str, partition_by: Sequence[str] = ()
) -> bool:
    """Return whether the path is absent or is a directory containing only Spark job output."""
    file_system, hadoop_path = locate(spark, path)
    if not file_system.exists(hadoop_path):
        return True

    def count_matches(pattern: str) -> int:
        return len(file_system.globStatus(locate(spark, f"{path}/{pattern}")[1]))

    partition_globs = ",".join(f"{name}=*" for name in {"_bucket", *partition_by})
    return (
        file_system.isDirectory(hadoop_path)
        and count_matches("*")
        == count_matches(
            "{part-*,_SUCCESS,_temporary,_changes,.*.crc," + partition_globs + "}"
        )
        and count_matches("*=*/*") == count_matches("*=*/{part-*,.*.crc}")
    )


def renumber_part_files(spark: SparkSession, folder: str, extension: str) -> None:
    """Rename newly written part files to sequential names that are stable across runs."""
    file_system, pattern = locate(spark, f"{folder}/part-*")
    part_files = [status.getPath() for status in file_system.globStatus(pattern)]
    part_files.sort(
        key=lambda part: tuple(
            map(int, _PART_FILE_PATTERN.match(part.getName()).groups())
        )
    )
    for index, part in enumerate(part_files):
        target_path = f"{folder}/part-{index:05}.{extension}"
        if not file_system.rename(part, locate(spark, target_path)[1]):
            raise OSError(f"could not create {target_path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_sql_folder(spark: SparkSession, folder: str) -> dict[str, str]:
    """Read a directory's ``.sql`` files in name order and return the statements by file stem."""
    if not exists(spark, folder):
        raise FileNotFoundError(f"there is no folder {folder}")
    file_system, pattern = locate(spark, f"{folder}/*.sql")
    paths = sorted(
        status.getPath().toString() for status in file_system.globStatus(pattern)
    )
    return {PurePosixPath(path).stem: read_text(spark, path) for path in paths}


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def write_report(spark: SparkSession, path: str, report: Mapping) -> None:
    """Write a report as a single indented JSON file."""
    write_text(spark, path, json.dumps(report, indent=2) + "\n")
