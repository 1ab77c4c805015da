"""DuckDB SQL reference queries for ``plans.assistant``."""

FORMAT_EXCHANGES = """
    SELECT
        message_id,
        lead(message_id) OVER turns AS reply_id,
        session_id,
        'User: ' || message_text || ' | AI: ' || lead(message_text) OVER turns AS memory_text
    FROM chat_messages
    WINDOW turns AS (PARTITION BY session_id ORDER BY sent_at, message_id)
    QUALIFY speaker = 'user' AND lead(speaker) OVER turns = 'assistant' AND memory_text IS NOT NULL
"""

ANSWERED_QUESTIONS = f"""
SELECT * FROM ({FORMAT_EXCHANGES})
WHERE message_id IN (SELECT message_id FROM chat_messages WHERE embedding IS NOT NULL)
"""
