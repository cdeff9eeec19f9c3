WITH incoming AS (FROM ${cleaned_messages} WHERE is_sound)
SELECT dimension, sk, array_to_string(member, '|') AS member_text, is_new FROM ${extended_members}
