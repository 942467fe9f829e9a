"""Fault injection for streaming tests."""

from dataclasses import dataclass

from airledger.streaming.batches import Pace


@dataclass(frozen=True)
class CrashAfterWriting(Pace):
    """Fail after a micro-batch is processed but before Spark commits it, so the batch is replayed on restart."""

    def follow(self, stream, process_batch, folder, **options):
        def process_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError("crash made up for the test")

        super().follow(stream, process_and_crash, folder, **options)
