"""The monthly loan fact table and the non-performing loan (NPL) reports derived from it."""
