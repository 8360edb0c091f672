"""What the exact batch jobs return for the small league of ``tests/league.py``, checked by hand.

Rows stand in the order of their text.
"""

from __future__ import annotations

from datetime import date

import pytest

from hardwood import jobs
from hardwood.functions import ROUND_ORDER
from tests.league import write_landing

EXPECTED = {
    "stg_bios": [
        ('ann', 'Annie', 'Ann', 'Lee', 'G', 72.0, 170, 'State', date(1970, 1, 5), None, None, 'USA', None),
        ('bob', None, 'BOB', 'Ford', None, None, None, None, None, None, None, None, None),
        ('bob', None, 'Bob', 'Ford', 'C', None, None, 'Tech', date(1971, 12, 30), None, None, None, None),
        ('cy', None, 'Cy', 'Cole', None, None, None, None, None, None, None, None, None),
        ('dee', None, 'Dee', 'Dunn', None, None, None, None, None, None, None, None, None),
    ],
    "stg_player_awards": [
        ('ann', 'All-NBA First Team', 1991, 'NBA', 'G'),
        ('ann', 'All-NBA First Team', 1992, 'NBA', 'G'),
        ('ann', 'Finals MVP', 1992, 'NBA', 'G'),
        ('ann', 'Most Valuable Player', 1991, 'NBA', 'G'),
        ('bob', 'All-Defensive Second Team', 1991, 'NBA', 'G'),
        ('bob', 'Sixth Man of the Year', 1993, 'NBA', 'G'),
        ('bob', 'most valuable player', 1991, 'NBA', 'G'),
        ('dee', 'All-Rookie First Team', 1992, 'NBA', 'G'),
        ('dee', 'Rookie of the Year', 1992, 'NBA', 'G'),
        ('nobody', 'Rookie of the Year', 1993, 'NBA', 'G'),
    ],
    "stg_allstars": [
        ('ann', 'Ann', 'Lee', 1991, 'East', 'NBA', 20, 20, None, None, 3, 2, None, None, None, None, 4, 10, None, None, None, None),
        ('ann', 'Ann', 'Lee', 1992, 'East', 'NBA', 20, None, None, None, 3, 2, None, None, None, None, 4, 10, None, None, None, None),
        ('bob', 'Bob', 'Ford', 1993, 'East', 'NBA', 20, 8, None, None, 3, 2, None, None, None, None, 4, 10, None, None, None, None),
        ('dee', 'Dee', 'Dunn', 1992, 'East', 'NBA', 20, 12, None, None, 3, 2, None, None, None, None, 4, 10, None, None, None, None),
        ('lost', 'Lo', 'St', 1993, 'East', 'NBA', 20, 2, None, None, 3, 2, None, None, None, None, 4, 10, None, None, None, None),
    ],
    "stg_drafts": [
        (1990, 1, 1, 1, 'AAA', 'X', 'ann', 'State', 'NBA'),
        (1990, 1, 2, 2, 'BBB', 'X', 'bob', 'Tech', 'NBA'),
        (1991, 1, 1, 1, 'BBB', 'X', 'dee', 'State', 'NBA'),
        (1991, 2, 0, 0, 'AAA', 'X', 'ghost', None, 'NBA'),
        (1991, 2, 3, 3, 'AAA', 'X', None, 'Tech', 'NBA'),
    ],
    "stg_hof": [
        ('ann', 'ANN LEE', 2001, 'Player'),
        ('ann', 'ANN LEE', 2003, 'Coach'),
        ('ann', 'Lee, Ann', 2000, 'Player'),
        ('cy', 'CY COLE', 2002, 'Coach'),
    ],
    "stg_coach_info": [
        ('ann', 1990, 'BBB', 'NBA', 2, 3, 3, 13, 4, 3),
        ('ann', 1991, 'AAA', 'NBA', 1, 7, 3, 16, 2, 4),
        ('cy', 1990, 'AAA', 'NBA', 1, 6, 4, 22, 7, 5),
        ('cy', 1991, 'BBB', 'NBA', 1, 3, 7, 18, 6, 2),
        ('dee', 1990, 'BBB', 'NBA', 1, 2, 2, None, 0, 0),
        ('dee', 1991, 'QQQ', 'NBA', 1, 1, 9, None, 0, 0),
    ],
    "stg_coach_awards": [
        ('cy', 'NBA Coach of the Year', 1990, 'NBA'),
        ('cy', 'Other', 1991, 'NBA'),
    ],
    "stg_playoffs": [
        (1991, 'CF', 'AAA', 'NBA', 'CCC', 'NBA', 4, 1),
        (1991, 'F', 'BBB', 'NBA', 'AAA', 'NBA', 4, 3),
        (1992, 'F', 'BBB', 'NBA', 'AAA', 'NBA', 4, 2),
        (1992, 'XX', 'BBB', 'NBA', 'DDD', 'NBA', 2, 0),
    ],
    "build_player_accolades": [
        ('ann', 'Ann', 'Lee', 'G', 'USA', 'State', 1990, 1, 'AAA', 'State', 4, 1, 1, 2, 0, 0, 0, 0, 1991, 1992, 2, 20, 1991, 1992, True, 2000, 'Player'),
        ('bob', 'BOB', 'Ford', None, None, None, 1990, 2, 'BBB', 'Tech', 3, 0, 0, 0, 1, 0, 0, 1, 1991, 1993, 1, 8, 1993, 1993, False, None, None),
        ('bob', 'Bob', 'Ford', 'C', None, 'Tech', 1990, 2, 'BBB', 'Tech', 3, 0, 0, 0, 1, 0, 0, 1, 1991, 1993, 1, 8, 1993, 1993, False, None, None),
        ('dee', 'Dee', 'Dunn', None, None, None, 1991, 1, 'BBB', 'State', 2, 0, 0, 0, 0, 1, 1, 0, 1992, 1992, 1, 12, 1992, 1992, False, None, None),
    ],
    "build_draft_performance": [
        ('ann', 'Ann', 'Lee', 'G', 'USA', 'State', 1990, '1990s', 1, 1, 'AAA', 'State', 4, 1, 1, 2, 2, 0, 0, True, 127, 39.0, 195, 5, 2, 'Ann Lee, Dee Dunn', 'Ann Lee, BOB Ford, BOB Ford'),
        ('bob', 'BOB', 'Ford', None, None, None, 1990, '1990s', 2, 1, 'BBB', 'Tech', 3, 0, 0, 0, 1, 0, 1, False, 17, 39.0, 195, 5, 4, 'BOB Ford, BOB Ford, Bob Ford', 'Ann Lee, BOB Ford, BOB Ford'),
        ('bob', 'BOB', 'Ford', None, None, None, 1990, '1990s', 2, 1, 'BBB', 'Tech', 3, 0, 0, 0, 1, 0, 1, False, 17, 39.0, 195, 5, 4, 'BOB Ford, BOB Ford, Bob Ford', 'Ann Lee, BOB Ford, BOB Ford'),
        ('bob', 'Bob', 'Ford', 'C', None, 'Tech', 1990, '1990s', 2, 1, 'BBB', 'Tech', 3, 0, 0, 0, 1, 0, 1, False, 17, 39.0, 195, 5, 4, 'BOB Ford, BOB Ford, Bob Ford', 'Ann Lee, BOB Ford, BOB Ford'),
        ('bob', 'Bob', 'Ford', 'C', None, 'Tech', 1990, '1990s', 2, 1, 'BBB', 'Tech', 3, 0, 0, 0, 1, 0, 1, False, 17, 39.0, 195, 5, 4, 'BOB Ford, BOB Ford, Bob Ford', 'Ann Lee, BOB Ford, BOB Ford'),
        ('dee', 'Dee', 'Dunn', None, None, None, 1991, '1990s', 1, 1, 'BBB', 'State', 2, 0, 0, 0, 1, 1, 0, False, 14, 7.0, 14, 2, 2, 'Ann Lee, Dee Dunn', 'Dee Dunn'),
        ('ghost', None, None, None, None, None, 1991, '1990s', 0, 2, 'AAA', None, 0, 0, 0, 0, 0, 0, 0, False, 0, 7.0, 14, 2, 1, None, 'Dee Dunn'),
    ],
    "build_coach_performance": [
        ('ann', 'Ann Lee', 2, 2, 10, 6, 29, 6, 7, 0.345, 1990, 1991, 2, 950, 109, 111, 113, 106, 107, 108, 800, 209, 211, 213, 208, 1, 0.5, 1, 1000, 0, None, None, True, 2003, 65),
        ('cy', 'Cy Cole', 2, 2, 9, 11, 40, 13, 7, 0.225, 1990, 1991, 2, 1600, 218, 222, 226, 212, 214, 216, 1600, 418, 422, 426, 416, 2, 1.0, 2, 2000, 2, 1990, 1991, True, 2002, 120),
        ('dee', 'Dee Dunn', 2, 2, 3, 11, None, 0, 0, None, 1990, 1991, 2, 850, 109, 111, 113, 106, 107, 108, 800, 209, 211, 213, 208, 1, 0.5, 0, 1000, 0, None, None, False, None, 5),
    ],
    "build_playoff_trends": [
        (1991, 3, 'AAA', 7, 7, 7, 'AAA 1990', 'E', 'AT', 'cy', 6, 4, 10, 0.6, 900, 109, 111, 113, 108, 800, 1000, 1, 7, 5, True, False, '1990s', 'E', 100),
        (1991, 3, 'BBB', 7, 7, 7, 'BBB 1990', 'W', 'AT', 'dee', 5, 5, 10, 0.5, 850, 109, 111, 113, 108, 800, 1000, 1, 4, 3, True, True, '1990s', 'W', 50),
        (1991, 3, 'CCC', 6, 7, 6, None, None, None, None, None, None, None, None, None, None, None, None, None, None, None, 0, 1, 4, False, False, '1990s', 'Unknown', None),
        (1992, 3, 'AAA', 7, 7, 7, 'AAA 1991', 'E', 'AT', 'ann', 7, 3, 10, 0.7, 950, 109, 111, 113, 108, 800, 1000, 0, 2, 4, True, False, '1990s', 'E', 150),
        (1992, 3, 'BBB', 7, 7, 7, 'BBB 1991', 'W', 'AT', 'cy', 3, 7, 10, 0.3, 700, 109, 111, 113, 108, 800, 1000, 2, 6, 2, True, True, '1990s', 'W', -100),
        (1992, 3, 'DDD', 0, 7, 0, None, None, None, None, None, None, None, None, None, None, None, None, None, None, None, 0, 0, 2, False, False, '1990s', 'Unknown', None),
    ],
    "build_all_marts": [
        ('build_coach_performance', 'table', 3),
        ('build_draft_performance', 'table', 7),
        ('build_player_accolades', 'table', 4),
        ('build_playoff_trends', 'table', 6),
        ('stg_allstars', 'view', 5),
        ('stg_bios', 'view', 5),
        ('stg_coach_awards', 'view', 2),
        ('stg_coach_info', 'view', 6),
        ('stg_drafts', 'view', 5),
        ('stg_hof', 'view', 4),
        ('stg_player_awards', 'view', 10),
        ('stg_playoffs', 'view', 4),
        ('stg_reg_season', 'view', 6),
    ],
    "run_data_tests": [
        ('build_coach_performance', 'coach_id', 'not_null', 0, 'pass'),
        ('build_coach_performance', 'coach_id', 'unique', 0, 'pass'),
        ('build_draft_performance', 'draft_overall_pick', 'not_null', 0, 'pass'),
        ('build_draft_performance', 'player_id', 'not_null', 0, 'pass'),
        ('build_draft_performance', 'player_id', 'unique', 1, 'fail'),
        ('build_player_accolades', 'player_id', 'not_null', 0, 'pass'),
        ('build_playoff_trends', 'playoff_year', 'not_null', 0, 'pass'),
        ('build_playoff_trends', 'team_id', 'not_null', 0, 'pass'),
        ('stg_allstars', 'player_id', 'not_null', 0, 'pass'),
        ('stg_allstars', 'player_id', 'relationships', 1, 'fail'),
        ('stg_bios', 'bio_id', 'not_null', 0, 'pass'),
        ('stg_bios', 'bio_id', 'unique', 1, 'fail'),
        ('stg_coach_info', 'coach_id', 'not_null', 0, 'pass'),
        ('stg_coach_info', 'season_year', 'not_null', 0, 'pass'),
        ('stg_coach_info', 'team_id', 'not_null', 0, 'pass'),
        ('stg_coach_info', 'team_id', 'relationships', 1, 'fail'),
        ('stg_drafts', 'draft_overall_pick', 'not_null', 0, 'pass'),
        ('stg_drafts', 'team_id', 'not_null', 0, 'pass'),
        ('stg_hof', 'category', 'accepted_values', 0, 'pass'),
        ('stg_hof', 'hof_id', 'not_null', 0, 'pass'),
        ('stg_player_awards', 'player_id', 'not_null', 0, 'pass'),
        ('stg_player_awards', 'player_id', 'relationships', 1, 'fail'),
        ('stg_playoffs', 'loser_team_id', 'not_null', 0, 'pass'),
        ('stg_playoffs', 'playoff_round', 'accepted_values', 1, 'fail'),
        ('stg_playoffs', 'winner_team_id', 'not_null', 0, 'pass'),
        ('stg_reg_season', 'conference_id', 'accepted_values', 1, 'fail'),
        ('stg_reg_season', 'season_year', 'not_null', 0, 'pass'),
        ('stg_reg_season', 'team_id', 'not_null', 0, 'pass'),
    ],
    "player_award_summary": [
        ('ann', 4, 1, 1, 2, 0, 0, 0, 0, 1991, 1992),
        ('bob', 3, 0, 0, 0, 1, 0, 0, 1, 1991, 1993),
        ('dee', 2, 0, 0, 0, 0, 1, 1, 0, 1992, 1992),
        ('nobody', 1, 0, 0, 0, 0, 1, 0, 0, 1993, 1993),
    ],
    "allstar_summary": [
        ('ann', 2, 20, 1991, 1992),
        ('bob', 1, 8, 1993, 1993),
        ('dee', 1, 12, 1992, 1992),
        ('lost', 1, 2, 1993, 1993),
    ],
    "hof_player_status": [
        ('ann', 'Lee, Ann', 2000, 'Player', True, 2),
    ],
    "coach_award_summary": [
        ('cy', 2, 1990, 1991),
    ],
    "league_size_by_season": [
        (1990, 3, 2),
        (1991, 3, 2),
    ],
    "playoff_series_sides": [
        (1991, 'CF', 6, 'AAA', 'CCC', 1, 4, 1),
        (1991, 'CF', 6, 'CCC', 'AAA', 0, 1, 4),
        (1991, 'F', 7, 'AAA', 'BBB', 0, 3, 4),
        (1991, 'F', 7, 'BBB', 'AAA', 1, 4, 3),
        (1992, 'F', 7, 'AAA', 'BBB', 0, 2, 4),
        (1992, 'F', 7, 'BBB', 'AAA', 1, 4, 2),
        (1992, 'XX', 0, 'BBB', 'DDD', 1, 2, 0),
        (1992, 'XX', 0, 'DDD', 'BBB', 0, 0, 2),
    ],
    "team_playoff_runs": [
        (1991, 'AAA', 7, 1, 7, 5, True, False, 7, 7),
        (1991, 'BBB', 7, 1, 4, 3, True, True, 7, 7),
        (1991, 'CCC', 6, 0, 1, 4, False, False, 7, 6),
        (1992, 'AAA', 7, 0, 2, 4, True, False, 7, 7),
        (1992, 'BBB', 7, 2, 6, 2, True, True, 7, 7),
        (1992, 'DDD', 0, 0, 0, 2, False, False, 7, 0),
    ],
    "notable_players_at_pick": [
        (0, None, 1),
        (1, 'Ann Lee, Dee Dunn', 2),
        (2, 'BOB Ford, BOB Ford, Bob Ford', 4),
    ],
    "notable_players_in_class": [
        (1990, 'Ann Lee, BOB Ford, BOB Ford', 5),
        (1991, 'Dee Dunn', 2),
    ],
    "draft_class_stats": [
        (1990, 5, 195, 39.0, 1),
        (1991, 2, 14, 7.0, 0),
    ],
    "draft_pick_scores": [
        ('ann', 1990, 1, 127),
        ('bob', 1990, 2, 17),
        ('dee', 1991, 1, 14),
        ('ghost', 1991, 0, 0),
    ],
    "pick_value_curve": [
        (1, 2, 70.5, 141, 1),
        (2, 4, 17.0, 68, 0),
    ],
    "draft_class_strength": [
        (1990, 5, 195, 39.0, 1),
        (1991, 2, 14, 7.0, 2),
    ],
    "greatest_playoff_runs": [
        (1, 1992, 'BBB', 98.0, True, 2),
        (2, 1991, 'BBB', 97.0, True, 3),
        (3, 1992, 'DDD', -2.0, False, 2),
        (4, 1991, 'CCC', -4.0, False, 4),
        (5, 1992, 'AAA', -4.0, False, 4),
        (6, 1991, 'AAA', -5.0, False, 5),
    ],
    "audit_id_collisions": [
        ('anm', 1, False, False),
        ('bob', 2, True, True),
        ('lost', 1, False, False),
    ],
    "franchise_playoff_history": [
        ('AAA', 2, 2, 0, 7, 1991, 1992),
        ('BBB', 2, 2, 2, 7, 1991, 1992),
        ('CCC', 1, 0, 0, 6, 1991, 1991),
        ('DDD', 1, 0, 0, 0, 1992, 1992),
    ],
    "titles_by_decade": [
        ('1990s', 'E', 0, 2, 2),
        ('1990s', 'Unknown', 0, 0, 2),
        ('1990s', 'W', 2, 2, 2),
    ],
    "dynasty_streaks": [
        ('BBB', 1991, 1992, 2),
    ],
    "league_parity_by_season": [
        (1990, 3, 0.081649658, 0.6, 0.4),
        (1991, 3, 0.163299316, 0.7, 0.3),
    ],
    "coach_change_effect": [
        ('AAA', 1991, 'ann', 'cy', 0.7, 0.6, 0.1),
        ('BBB', 1991, 'cy', 'dee', 0.3, 0.5, -0.2),
    ],
    "playoff_upsets": [
        (1991, 'F', 'BBB', 'AAA', 0.5, 0.6),
        (1992, 'F', 'BBB', 'AAA', 0.3, 0.7),
        (1992, 'XX', 'BBB', 'DDD', 0.3, 0.5),
    ],
    "dq_duplicate_bios": [
        ('bob', 2),
    ],
    "dq_redrafted_players": [
        ('ann', 2, 1990, 1990, 1),
    ],
    "dq_allstar_orphans": [
        ('lost', 1, 1993, 1993, 1),
    ],
    "dq_award_orphans": [
        ('nobody', 1, 1),
    ],
    "dq_coach_team_orphans": [
        ('dee', 1991, 'QQQ', 1),
    ],
    "dq_playoff_round_codes": [
        ('XX', 1),
    ],
    "dq_conference_codes": [
        ('C', 1),
    ],
    "dq_hof_categories": [
        ('Team', 1, 1),
        ('player', 1, 0),
    ],
    "dq_dual_inductees": [
        ('ann', 2000, 2003),
    ],
    "dq_drafted_missing_bios": [
        ('ghost', 1991, 'AAA', 'X'),
    ],
    "dq_home_away_mismatch": [
        ('BBB', 1991, 3, 7, 3, 6),
    ],
    "validate_playoff_trends": [
        (1991, 12, 12, 2, 1, 2, True),
        (1992, 8, 8, 2, 1, 2, True),
    ],
    "hof_profile_comparison": [
        (False, 2, 2.5, 0.0, 0.0, 1.0, 10.0),
        (True, 1, 4.0, 1.0, 2.0, 2.0, 20.0),
    ],
    "hof_snubs": [
        (1, 'bob', 17, 3, 1),
        (2, 'dee', 14, 2, 1),
    ],
    "draft_value_by_college": [
        ('State', 2, 70.5, 141, 1, 2),
        ('Tech', 4, 17.0, 68, 0, 4),
        (None, 1, 0.0, 0, 0, 0),
    ],
    "draft_value_by_team": [
        ('AAA', 2, 63.5, 127, 1990, 1991),
        ('BBB', 5, 16.4, 82, 1990, 1991),
    ],
    "era_scoring_trends": [
        ('1990s', 6, 83.5, 90.5, 10.5),
    ],
    "allstar_scoring_leaders": [
        (1, 'ann', 20, 2),
        (2, 'dee', 12, 1),
        (3, 'bob', 8, 1),
        (4, 'lost', 2, 1),
    ],
    "coach_leaderboard": [
        (1, 'cy', 'Cy Cole', 120, 9, 0.225),
        (2, 'ann', 'Ann Lee', 65, 10, 0.345),
        (3, 'dee', 'Dee Dunn', 5, 3, None),
    ],
    "team_season_margins": [
        ('AAA', 1990, 90.0, 80.0, 10.0),
        ('AAA', 1991, 95.0, 80.0, 15.0),
        ('BBB', 1990, 85.0, 80.0, 5.0),
        ('BBB', 1991, 70.0, 80.0, -10.0),
        ('CCC', 1990, 80.0, 80.0, 0.0),
        ('DDD', 1991, 81.0, 80.0, 1.0),
    ],
    "award_winners_by_season": [
        (1991, 'All-Defensive Second Team', 1, 1),
        (1991, 'All-NBA First Team', 1, 1),
        (1991, 'Most Valuable Player', 1, 1),
        (1991, 'most valuable player', 1, 1),
        (1992, 'All-NBA First Team', 1, 1),
        (1992, 'All-Rookie First Team', 1, 1),
        (1992, 'Finals MVP', 1, 1),
        (1992, 'Rookie of the Year', 1, 1),
        (1993, 'Rookie of the Year', 1, 1),
        (1993, 'Sixth Man of the Year', 1, 1),
    ],
    "franchise_team_codes": [
        ('F1', 'AAA', 1990, 1991, 2, 'AAA 1991'),
        ('F2', 'BBB', 1990, 1991, 2, 'BBB 1991'),
        ('F3', 'CCC', 1990, 1990, 1, 'CCC 1990'),
        ('F3', 'DDD', 1991, 1991, 1, 'DDD 1991'),
    ],
    "allstar_career_totals": [
        ('ann', 2, 40, 20, 6, 4, 8, 20, None, None, 0.4, None),
        ('bob', 1, 20, 8, 3, 2, 4, 10, None, None, 0.4, None),
        ('dee', 1, 20, 12, 3, 2, 4, 10, None, None, 0.4, None),
        ('lost', 1, 20, 2, 3, 2, 4, 10, None, None, 0.4, None),
    ],
    "coaching_handovers": [
        ('F1', 1991, 'AAA', 'ann', 'cy', 1, 0.6, 0.7, 0.1),
        ('F2', 1991, 'BBB', 'cy', 'dee', 1, 0.5, 0.3, -0.2),
    ],
}

#: The staged team season of AAA in 1990, column by column.
TEAM_SEASON = {
    "team_id": "AAA", "franchise_id": "F1", "league_id": "NBA", "team_name": "AAA 1990", "conference_id": "E", "division_id": "AT",
    "playoff_round": "F", "made_playoffs": True, "arena": None, "season_year": 1990, "league_rank": 1, "conference_rank": None,
    "wins": 6, "losses": 4, "games_played": 10, "home_wins": 6, "home_losses": 0, "away_wins": 0, "away_losses": 4, "neutral_wins": 0, "neutral_losses": 0,
    "conference_wins": 21, "conference_losses": 22, "division_wins": 23, "division_losses": 24, "attendance": 1000, "total_minutes": 2400, "pace": 90.5,
    "team_field_goals_made": 100, "team_field_goals_attempted": 101, "team_free_throws_made": 102, "team_free_throws_attempted": 103,
    "team_three_pointers_made": 104, "team_three_pointers_attempted": 105, "team_offensive_rebounds": 106, "team_defensive_rebounds": 107,
    "team_total_rebounds": 108, "team_assists": 109, "team_personal_fouls": 110, "team_steals": 111, "team_blocks": 113, "team_turnovers": 112, "team_points": 900,
    "opponent_field_goals_made": 200, "opponent_field_goals_attempted": 201, "opponent_free_throws_made": 202, "opponent_free_throws_attempted": 203,
    "opponent_three_pointers_made": 204, "opponent_three_pointers_attempted": 205, "opponent_offensive_rebounds": 206, "opponent_defensive_rebounds": 207,
    "opponent_total_rebounds": 208, "opponent_assists": 209, "opponent_personal_fouls": 210, "opponent_steals": 211, "opponent_blocks": 213,
    "opponent_turnovers": 212, "opponent_points": 800,
}


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    return write_landing(spark, str(tmp_path_factory.mktemp("league") / "landing"))


def _text(row: tuple) -> str:
    return repr(tuple(round(v, 9) if isinstance(v, float) else v for v in row)).replace("datetime.date", "date")


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns(spark, landing, job):
    rows = getattr(jobs, job)(spark, landing).collect()
    assert sorted(_text(tuple(r)) for r in rows) == [_text(r).replace("datetime.date", "date") for r in EXPECTED[job]]


def test_team_columns_keep_their_sources(spark, landing):
    rows = jobs.stg_reg_season(spark, landing)
    assert rows.columns == [*TEAM_SEASON]
    assert rows.where("team_id = 'AAA' and season_year = 1990").first().asDict() == TEAM_SEASON
    assert {(r.team_id, r.season_year): r.made_playoffs for r in rows.collect()} == {
        ("AAA", 1990): True, ("BBB", 1990): True, ("CCC", 1990): False, ("AAA", 1991): True, ("BBB", 1991): True, ("DDD", 1991): False}


def test_depth_of_every_round():
    assert ROUND_ORDER == {"RR": 1, "QF": 2, "DSF": 2, "DF": 3, "SF": 3, "CFR": 4, "CSF": 5, "CF": 6, "F": 7}
