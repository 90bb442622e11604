from tests.llm.corpus import documents, nothing

__all__ = ["documents", "nothing"]
