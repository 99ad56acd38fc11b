"""Java UDFs compiled from source at runtime, for loops that are too slow in SQL or NumPy."""

from __future__ import annotations

import threading
from importlib.resources import files
from pathlib import Path
from weakref import WeakKeyDictionary
from zipfile import ZipFile

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_lock = threading.Lock()
_registered: WeakKeyDictionary[SparkSession, set[str]] = WeakKeyDictionary()


def register_binary_udf(spark: SparkSession, java_class: str) -> str:
    """Register a bundled ``UDF1`` class with a binary return type and return its SQL name."""
    udf_name = java_class.replace(".", "_").lower()
    with _lock:
        if udf_name not in _registered.setdefault(spark, set()):
            jvm = spark._jvm
            jar_path = _compile_jar(spark, java_class)
            spark.sql(f'ADD JAR "{jar_path.as_uri()}"')
            urls = spark.sparkContext._gateway.new_array(jvm.java.net.URL, 1)
            urls[0] = jvm.java.net.URL(jar_path.as_uri())
            udf = jvm.java.net.URLClassLoader(urls).loadClass(java_class).newInstance()
            return_type = jvm.org.apache.spark.sql.types.DataTypes.BinaryType
            spark._jsparkSession.udf().register(udf_name, udf, return_type)
            _registered[spark].add(udf_name)
    return udf_name


def _compile_jar(spark: SparkSession, java_class: str) -> Path:
    """Compile a class with Spark's bundled Janino to a JAR in the application's temp directory."""
    jar_path = Path(
        SparkFiles.getRootDirectory(), "reelfactor-jars", f"{java_class}.jar"
    )
    if not jar_path.exists():
        package, _, simple_name = java_class.rpartition(".")
        compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
        compiler.cook(files(package).joinpath(f"{simple_name}.java").read_text())
        classes = dict(compiler.getBytecodes())
        jar_path.parent.mkdir(exist_ok=True)
        with ZipFile(jar_path, "w") as archive:
            for class_name, bytecode in classes.items():
                archive.writestr(f"{class_name.replace('.', '/')}.class", bytecode)
    return jar_path
