"""Key-date tables kept current as rows arrive: a resumable stream and batches
of corrections."""
