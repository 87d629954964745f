"""The published business models: mart tables and gold views."""
