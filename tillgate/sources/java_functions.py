"""Register this package's Java classes as UDFs, for work that must run in the executor JVM.

Classes are compiled on first use with the Janino compiler bundled with Spark, so no build step or
extra dependency is needed.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence
from importlib import resources

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillgate import storage

_registered_functions: set[tuple[str, str]] = set()
_class_loaders: dict[tuple[str, str], JavaObject] = {}
_registration_lock = threading.Lock()


def call_java(
    spark: SparkSession,
    name: str,
    argument: Column,
    return_type: DataType,
    opens_files: bool = False,
    uses: Sequence[str] = (),
) -> Column:
    """Call the UDF defined in ``<name>.java``, registering it on first use.

    Set ``opens_files`` to pass the Hadoop configuration to the UDF. ``uses`` lists the classes it
    depends on, in dependency order.
    """
    session = spark._jsparkSession
    udf_name = f"tillgate_{name}"
    with _registration_lock:
        if (session.sessionUUID(), name) not in _registered_functions:
            loader, _ = _compile(spark, __package__, (*uses, name))
            instance = loader.loadClass(f"tillgate.{name}").newInstance()
            if opens_files:
                instance.configure(session.sessionState().newHadoopConf())
            # ``registerJavaFunction`` requires generic signatures, which Janino does not emit.
            session.udf().register(
                udf_name, instance, session.parseDataType(return_type.json())
            )
            _registered_functions.add((session.sessionUUID(), name))
    return F.call_function(udf_name, argument)


def create_java_object(
    spark: SparkSession, package: str, sources: Sequence[str], name: str
) -> JavaObject:
    """Instantiate a class from a package's Java ``sources``, for use in RDD jobs or SQL queries."""
    cache_key = spark._jsparkSession.sessionUUID(), package
    with _registration_lock:
        if cache_key not in _class_loaders:
            loader, jar = _compile(spark, package, sources)
            # RDD jobs run outside the SQL session and cannot see session-scoped JARs.
            spark._jsc.addJar(jar)
            _class_loaders[cache_key] = loader
    return _class_loaders[cache_key].loadClass(f"tillgate.{name}").newInstance()


def _compile(
    spark: SparkSession, package: str, sources: Sequence[str]
) -> tuple[JavaObject, str]:
    """Compile sources in order, ship them to executors and return the class loader and JAR path."""
    classes, loader = {}, None
    for source in sources:
        compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
        compiler.setParentClassLoader(loader)
        compiler.cook(resources.files(package).joinpath(f"{source}.java").read_text())
        for class_name, bytecode in compiler.getBytecodes().items():
            classes[f"{class_name.replace('.', '/')}.class"] = bytecode
        loader = compiler.getClassLoader()
    jar = storage.write_code_archive(spark, f"{sources[-1]}.jar", classes)
    spark.sql(f'ADD JAR "{jar}"')
    return loader, jar
