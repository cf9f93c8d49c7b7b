"""On-disk token id storage with one zstandard frame per document and a shared, trained compression dictionary.

The dictionary lets short documents compress well while remaining independently readable. A store is a directory
containing `manifest.json`, the dictionary, and data files with this layout (all numbers little-endian):

    frames | one INDEX_ENTRY_DTYPE record per frame | SHA-256 of the dictionary, number of frames (u64), "MHTOKENS"

Each task attempt writes its own files and the manifest is committed last, so a lost executor or a failed run
leaves at most orphaned files. Executors access the directory through `pyarrow.fs`.
"""

import hashlib
import itertools
import struct
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, xxhash64

from meterhouse.llm import ragged
from meterhouse.llm.sampling import bounded_sample
from meterhouse.llm.tasks import (
    SLICE_SIZE,
    Columns,
    map_batches,
    iter_slices,
    sanitize_text,
)
from meterhouse.llm.vocabulary import Vocabulary
from meterhouse.sources import files

INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("no_id", "?"),
        ("offset", "<i8"),
        ("size", "<u4"),
        ("n_tokens", "<u4"),
    ]
)
_FOOTER = struct.Struct("<32sQ8s")
_MAGIC = b"MHTOKENS"


@dataclass(frozen=True)
class CompressionConfig:
    """Compression settings. The dictionary trains on up to `sample_size` documents of at most `sample_text_bytes` each."""

    level: int = 3
    dictionary_bytes: int = 112 << 10
    sample_size: int = 2000
    sample_text_bytes: int = 16 << 10
    documents_per_file: int = 200_000


@dataclass(frozen=True)
class DataFile:
    """Manifest entry. `start` is the file's global token offset; `last_id` is None if all its document ids are null."""

    name: str
    last_id: int | None
    start: int


@dataclass(frozen=True)
class TokenStore:
    """Stores each document's token ids in ascending order of document id."""

    uri: str
    id_type: str
    dictionary: bytes
    data_files: tuple[DataFile, ...] = ()

    @property
    def dictionary_hash(self) -> bytes:
        return hashlib.sha256(self.dictionary).digest()

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        store_dir: str,
        vocabulary: Vocabulary,
        end_id: int,
        compression: CompressionConfig = CompressionConfig(),
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> None:
        """Write each document's token ids followed by `end_id`, replacing any store in `store_dir` on completion.

        Null or empty texts are stored as just `end_id`. Null ids sort first, and rows with duplicate ids are all kept,
        ordered by text hash. Other columns are ignored. Empty input produces a store with no data files, and
        the dictionary is empty if there is too little text to train it.
        """
        spark = docs.sparkSession
        id_type = vocabulary.id_type(end_id).str
        texts_df = docs.select(
            col(id_column).cast("long").alias("doc_id"),
            sanitize_text(text_column).alias("text"),
        )
        serialize = partial(_serialize_token_ids, vocabulary, end_id, id_type)
        store = cls(
            files.qualify_path(spark, store_dir),
            id_type,
            _train_dictionary(texts_df, serialize, compression),
        )
        digest = store.dictionary_hash.hex()
        files.write_bytes(spark, f"{store_dir}/{digest}.dictionary", store.dictionary)

        sort_keys = ("doc_id", xxhash64("text"))
        sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        write_files = partial(store._write_files, serialize, compression)
        written_files = sorted(
            map_batches(
                sorted_df, "name string, last_id long, n_tokens long", write_files
            ).collect()
        )
        token_offsets = itertools.accumulate(
            (file.n_tokens for file in written_files), initial=0
        )
        data_files = [
            asdict(DataFile(file.name, file.last_id, start))
            for file, start in zip(written_files, token_offsets)
        ]
        manifest = {
            "id_type": id_type,
            "end_id": end_id,
            "dictionary_sha256": digest,
            "files": data_files,
        }
        files.write_control_file(spark, f"{store_dir}/manifest.json", manifest)

    @classmethod
    def open(cls, spark: SparkSession, store_dir: str) -> "TokenStore":
        manifest = files.read_control_file(spark, f"{store_dir}/manifest.json")
        if manifest is None:
            raise FileNotFoundError(f"{store_dir} holds no finished token store.")
        dictionary = files.read_bytes(
            spark, f"{store_dir}/{manifest['dictionary_sha256']}.dictionary"
        )
        data_files = tuple(DataFile(**file) for file in manifest["files"])
        store = cls(
            files.qualify_path(spark, store_dir),
            manifest["id_type"],
            dictionary,
            data_files,
        )
        if store.dictionary_hash.hex() != manifest["dictionary_sha256"]:
            raise ValueError(f"The dictionary in {store_dir} does not match its hash.")
        return store

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the store as (doc_id, start, n_tokens, frame_bytes, ids) rows, using one task per file.

        `start` is the document's global token offset, and `ids` holds little-endian unsigned 32-bit integers.
        """
        file_indices_df = spark.range(
            0, len(self.data_files), 1, max(len(self.data_files), 1)
        )
        return map_batches(
            file_indices_df,
            "doc_id long, start long, n_tokens long, frame_bytes long, ids binary",
            self._read,
        )

    def ids_of(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with `doc_id`, or raise KeyError. Reads one index and one frame."""
        file = next(
            (
                file
                for file in self.data_files
                if file.last_id is not None and file.last_id >= doc_id
            ),
            None,
        )
        if file:
            with self._open(file) as stream:
                index = self._index(stream)
                for entry in index[(index["doc_id"] == doc_id) & ~index["no_id"]][:1]:
                    frame = stream.read_at(int(entry["size"]), int(entry["offset"]))
                    return np.frombuffer(
                        self._decompressor().decompress(frame), self.id_type
                    )
        raise KeyError(doc_id)

    def _shared_dictionary(self) -> zstandard.ZstdCompressionDict:
        return zstandard.ZstdCompressionDict(self.dictionary)

    def _decompressor(self) -> zstandard.ZstdDecompressor:
        return zstandard.ZstdDecompressor(self._shared_dictionary())

    def _open(self, file: DataFile) -> pa.NativeFile:
        filesystem, store_dir = FileSystem.from_uri(self.uri)
        return filesystem.open_input_file(f"{store_dir}/{file.name}")

    def _index(self, stream: pa.NativeFile) -> np.ndarray:
        footer_offset = stream.size() - _FOOTER.size
        digest, num_frames, magic = _FOOTER.unpack(
            stream.read_at(_FOOTER.size, footer_offset)
        )
        if (digest, magic) != (self.dictionary_hash, _MAGIC):
            raise ValueError(
                f"A file in {self.uri} is cut off or was written with another dictionary."
            )
        index_size = num_frames * INDEX_ENTRY_DTYPE.itemsize
        return np.frombuffer(
            stream.read_at(index_size, footer_offset - index_size), INDEX_ENTRY_DTYPE
        )

    def _write_files(
        self,
        serialize: partial,
        compression: CompressionConfig,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        filesystem, store_dir = FileSystem.from_uri(self.uri)
        compressor = zstandard.ZstdCompressor(
            compression.level,
            self._shared_dictionary(),
            write_checksum=True,
            write_dict_id=False,
        )
        bytes_per_token = np.dtype(self.id_type).itemsize
        documents = (
            pair
            for batch in batches
            for pair in zip(batch["doc_id"].to_pylist(), serialize(batch["text"]))
        )
        for file_index, first_doc in enumerate(documents):
            file_name = f"part-{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid.uuid4().hex[:12]}.tokens"
            remaining_docs = itertools.islice(
                documents, compression.documents_per_file - 1
            )
            entries = []
            with filesystem.open_output_stream(
                f"{store_dir}/{file_name}", buffer_size=1 << 20
            ) as stream:
                for doc_id, token_bytes in itertools.chain([first_doc], remaining_docs):
                    offset, size = stream.tell(), stream.write(
                        compressor.compress(token_bytes)
                    )
                    entries.append(
                        (
                            doc_id or 0,
                            doc_id is None,
                            offset,
                            size,
                            len(token_bytes) // bytes_per_token,
                        )
                    )
                index = np.array(entries, INDEX_ENTRY_DTYPE)
                stream.write(
                    index.tobytes()
                    + _FOOTER.pack(self.dictionary_hash, len(index), _MAGIC)
                )
            yield [file_name], [doc_id], [int(index["n_tokens"].sum())]

    def _read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        decompress = self._decompressor().decompress
        for file in (
            self.data_files[file_index]
            for batch in batches
            for file_index in batch["id"].to_pylist()
        ):
            with self._open(file) as stream:
                index = self._index(stream)
                token_offsets = file.start + ragged.lengths_to_bounds(index["n_tokens"])
                for row_slice in ragged.iter_row_slices(
                    ragged.lengths_to_bounds(index["n_tokens"]), SLICE_SIZE // 4
                ):
                    entries = index[row_slice]
                    frame_bounds = ragged.lengths_to_bounds(entries["size"]).tolist()
                    frames = stream.read_at(frame_bounds[-1], int(entries["offset"][0]))
                    token_bytes = b"".join(
                        decompress(frames[start:end])
                        for start, end in itertools.pairwise(frame_bounds)
                    )
                    token_ids = np.frombuffer(token_bytes, self.id_type).astype("<u4")
                    yield (
                        pa.array(
                            entries["doc_id"].copy(), mask=entries["no_id"].copy()
                        ),
                        token_offsets[row_slice],
                        entries["n_tokens"].astype(np.int64),
                        entries["size"].astype(np.int64),
                        ragged.to_string_array(
                            token_ids,
                            4 * ragged.lengths_to_bounds(entries["n_tokens"]),
                            pa.binary(),
                        ),
                    )


def _serialize_token_ids(
    vocabulary: Vocabulary, end_id: int, id_type: str, texts: pa.Array
) -> Iterator[bytes]:
    for row_slice in iter_slices(texts):
        token_ids, bounds = vocabulary.encode(texts[row_slice], end_id)
        token_ids = token_ids.astype(id_type)
        yield from (
            token_ids[start:end].tobytes()
            for start, end in itertools.pairwise(bounds.tolist())
        )


def _train_dictionary(
    texts_df: DataFrame, serialize: partial, compression: CompressionConfig
) -> bytes:
    short_texts_df = texts_df.filter(
        octet_length("text") <= compression.sample_text_bytes
    )
    sample = bounded_sample(
        short_texts_df,
        compression.sample_size,
        "doc_id",
        "text",
        total=texts_df.count(),
    ).toArrow()
    examples = list(serialize(sample["text"].combine_chunks().cast(pa.string())))
    dictionary_size = min(compression.dictionary_bytes, sum(map(len, examples)) // 10)
    if len(examples) < 10 or dictionary_size < 256:
        return b""
    return zstandard.train_dictionary(
        dictionary_size, examples, k=256, d=6, level=compression.level
    ).as_bytes()
